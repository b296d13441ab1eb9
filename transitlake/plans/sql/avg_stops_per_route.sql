-- Distinct pairs of a route and a stop, divided by the routes that have stop times.
WITH served AS (
    SELECT DISTINCT route_id, stop_id
    FROM trips JOIN stop_times USING (trip_id) SEMI JOIN routes USING (route_id)
)
SELECT
    ((200 * pairs + n) // nullif(2 * n, 0) * 0.01)::DECIMAL(21, 2) AS avg_stops_per_route,
    n AS routes_counted
FROM (SELECT count(stop_id) AS pairs, count(DISTINCT route_id) AS n FROM served)
