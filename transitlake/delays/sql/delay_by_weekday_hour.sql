-- All eight groupings by year, weekday and hour.
SELECT
    coalesce(y, -1)::INT AS year,
    coalesce(w, -1)::INT AS weekday,
    coalesce(h, -1)::INT AS hour,
    count(*) AS delay_records,
    sum(min_delay)::BIGINT AS total_minutes,
    (
        sign(total_minutes)
        * ((200 * abs(total_minutes) + delay_records) // (2 * delay_records)) * 0.01
    )::DECIMAL(21, 2) AS avg_delay_minutes
FROM (SELECT year(date) AS y, isodow(date) AS w, hour(clock) AS h, min_delay FROM delays)
WHERE COLUMNS(*) IS NOT NULL
GROUP BY CUBE (y, w, h)
HAVING count(*) > 0
