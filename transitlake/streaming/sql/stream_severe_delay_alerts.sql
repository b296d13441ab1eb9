WITH alerts AS (
    SELECT
        route,
        date AS report_date,
        (SELECT min(route_id) FROM routes WHERE route_short_name = route) AS gtfs_route_id
    FROM delays
    WHERE route IS NOT NULL AND date IS NOT NULL AND min_delay >= 30
    GROUP BY route, date
    HAVING count(*) >= 3
)
SELECT *, (SELECT min(route_long_name) FROM routes WHERE route_id = gtfs_route_id) AS route_name
FROM alerts
