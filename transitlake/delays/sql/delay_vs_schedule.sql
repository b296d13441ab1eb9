-- Delay records per hundred trips of the least route id with that number.
WITH chosen AS (
    SELECT route_short_name AS route, min(route_id) AS gtfs_route_id FROM routes GROUP BY route
),
counted AS (
    SELECT *, (SELECT count(*) FROM trips WHERE route_id = gtfs_route_id) AS trip_count
    FROM chosen
    WHERE gtfs_route_id IS NOT NULL
)
SELECT
    route,
    gtfs_route_id,
    delay_records,
    avg_delay_minutes,
    trip_count,
    100 * delay_records / nullif(trip_count, 0) AS records_per_100_trips
FROM route_means LEFT JOIN counted USING (route)
