-- Logged route numbers with the scheduled routes of that short name, then those without any.
SELECT
    route_short_name AS delay_route,
    route_id AS gtfs_route_id,
    route_long_name AS gtfs_route_name,
    route_id IS NOT NULL AS matched
FROM routes SEMI JOIN delays ON route = route_short_name
UNION ALL
SELECT DISTINCT route, NULL, NULL, false
FROM delays ANTI JOIN routes ON route = route_short_name
WHERE route IS NOT NULL
