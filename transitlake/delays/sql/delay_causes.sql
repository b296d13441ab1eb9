-- Each year's causes by the minutes that they cost.
WITH totals AS (
    SELECT
        year,
        coalesce(cause, 'unknown') AS cause,
        count(*) AS delay_records,
        sum(min_delay)::BIGINT AS total_minutes
    FROM delays
    WHERE min_delay > 0
    GROUP BY ALL
),
shares AS (
    SELECT *, total_minutes / sum(total_minutes) OVER (PARTITION BY year) AS share FROM totals
)
SELECT
    * EXCLUDE (share),
    (row_number() OVER by_cost)::INT AS rank,
    share,
    sum(share) OVER by_cost AS cumulative_share
FROM shares
WINDOW by_cost AS (PARTITION BY year ORDER BY total_minutes DESC, cause)
