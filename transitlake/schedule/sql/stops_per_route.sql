-- Distinct stops of each route, and those that it serves alone.
WITH served AS (
    SELECT DISTINCT route_id, stop_id
    FROM trips JOIN stop_times USING (trip_id) SEMI JOIN routes USING (route_id)
)
SELECT route_id, count(stop_id) AS stop_count, count(stop_id) FILTER (routes = 1) AS sole_stops
FROM (SELECT *, count(*) OVER (PARTITION BY stop_id) AS routes FROM served)
GROUP BY route_id
