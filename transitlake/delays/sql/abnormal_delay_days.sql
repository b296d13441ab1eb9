-- Days above the mean of the 28 before by three standard deviations, compared in whole numbers.
WITH days AS (SELECT date, count(*) AS n FROM delays WHERE date IS NOT NULL GROUP BY date),
baselines AS (
    SELECT d.date, d.n, coalesce(e.n, 0) AS earlier
    FROM days d
    CROSS JOIN range(1, 29) AS offsets (back)
    LEFT JOIN days e ON e.date = d.date - back::INT
    WHERE d.date >= (SELECT min(date) + 28 FROM days)
),
commonest AS (
    SELECT date, cause
    FROM delays
    WHERE cause IS NOT NULL
    GROUP BY date, cause
    QUALIFY row_number() OVER (PARTITION BY date ORDER BY count(*) DESC, cause) = 1
)
SELECT
    date AS report_date,
    n AS records,
    avg(earlier) AS baseline_mean,
    stddev_pop(earlier) AS baseline_sd,
    cause AS top_cause
FROM baselines LEFT JOIN commonest USING (date)
GROUP BY date, n, cause
HAVING sum(n - earlier) > 0
    AND sum(n - earlier) * sum(n - earlier)
        > 9 * (28 * sum(earlier * earlier) - sum(earlier) * sum(earlier))
