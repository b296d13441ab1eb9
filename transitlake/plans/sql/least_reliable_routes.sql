-- The ten highest mean delays among routes with enough records.
SELECT
    (row_number() OVER (ORDER BY avg_delay_minutes DESC, route))::INT AS rank,
    route,
    avg_delay_minutes,
    delay_records
FROM route_means
WHERE delay_records >= 100
QUALIFY rank <= 10
