SELECT
    date AS report_date,
    count(*) AS records,
    coalesce(sum(min_delay), 0)::BIGINT AS total_minutes,
    max(min_delay) AS max_delay,
    count(*) FILTER (min_delay >= 30) AS severe_records
FROM delays
WHERE date IS NOT NULL
GROUP BY date
