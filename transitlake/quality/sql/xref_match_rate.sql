-- Route numbers and records that the schedule knows, per year and overall.
WITH marked AS (
    SELECT
        year,
        route,
        EXISTS (FROM routes WHERE route_short_name = route AND route_id IS NOT NULL) AS matched
    FROM delays
)
SELECT
    coalesce(year::VARCHAR, 'all') AS scope,
    count(DISTINCT route) AS delay_routes,
    count(DISTINCT route) FILTER (matched) AS matched_routes,
    count(route) AS records,
    count(route) FILTER (matched) AS matched_records,
    matched_routes / nullif(delay_routes, 0) AS match_rate
FROM marked
GROUP BY ROLLUP (year)
