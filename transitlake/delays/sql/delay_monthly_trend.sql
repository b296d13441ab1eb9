-- Each month of a route against all its months up to a year before.
WITH months AS (
    SELECT route, date_trunc('month', date)::DATE AS month, count(*) AS n, sum(min_delay) AS total
    FROM delays
    WHERE route IS NOT NULL AND date IS NOT NULL AND min_delay IS NOT NULL
    GROUP BY ALL
),
paired AS (
    SELECT m.*, e.n AS n_then, e.total AS total_then, date_diff('month', e.month, m.month) AS ago
    FROM months m JOIN months e USING (route)
)
SELECT
    route,
    month,
    n AS delay_records,
    total / n AS mean_delay,
    total / n - max(total_then / n_then) FILTER (ago = 12) AS change_on_year,
    sum(total_then) FILTER (ago < 12) / sum(n_then) FILTER (ago < 12) AS trailing_mean
FROM paired
WHERE ago BETWEEN 0 AND 12
GROUP BY route, month, n, total
