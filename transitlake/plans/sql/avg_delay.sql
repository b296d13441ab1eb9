-- The mean of all delays, rounded half away from zero in whole hundredths.
SELECT
    (sign(total) * ((200 * abs(total) + n) // nullif(2 * n, 0)) * 0.01)::DECIMAL(21, 2)
        AS avg_delay_minutes,
    n AS delay_records
FROM (SELECT sum(min_delay)::BIGINT AS total, count(min_delay) AS n FROM delays)
