-- Trips, routes and the busiest hour of every stop.
WITH visits AS (
    SELECT stop_id, count(DISTINCT trip_id) AS trips, count(DISTINCT route_id) AS routes
    FROM stop_times LEFT JOIN trips USING (trip_id)
    GROUP BY stop_id
),
hours AS (
    SELECT stop_id, departure_s // 3600 % 24 AS busiest_hour, count(DISTINCT trip_id) AS n
    FROM stop_times
    WHERE trip_id IS NOT NULL AND departure_s IS NOT NULL
    GROUP BY stop_id, busiest_hour
    QUALIFY row_number() OVER (PARTITION BY stop_id ORDER BY n DESC, busiest_hour) = 1
)
SELECT
    stop_id,
    min(nullif(trim(stop_name, ' '), '')) AS stop_name,
    coalesce(visits.trips, 0) AS trips,
    coalesce(visits.routes, 0) AS routes,
    busiest_hour
FROM raw_stops LEFT JOIN visits USING (stop_id) LEFT JOIN hours USING (stop_id)
WHERE stop_id IS NOT NULL
GROUP BY ALL
