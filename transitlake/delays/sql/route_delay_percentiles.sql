-- Nearest-rank percentiles, read from each route's sorted delays.
SELECT
    route,
    n AS delay_records,
    sorted[(50 * n + 99) // 100] AS p50,
    sorted[(90 * n + 99) // 100] AS p90,
    sorted[(99 * n + 99) // 100] AS p99,
    sorted[n] AS max_delay
FROM (
    SELECT route, count(*) AS n, list(min_delay ORDER BY min_delay) AS sorted
    FROM delays
    WHERE route IS NOT NULL AND min_delay IS NOT NULL
    GROUP BY route
)
