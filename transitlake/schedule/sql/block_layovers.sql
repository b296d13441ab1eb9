-- The time between the end of one trip of a block and the start of the next.
WITH gaps AS (
    SELECT *, start_s - lag(end_s) OVER (
        PARTITION BY service_id, block_id ORDER BY start_s, end_s, trip_id
    ) AS layover
    FROM (SELECT DISTINCT service_id, block_id, trip_id FROM raw_trips) JOIN spans USING (trip_id)
    WHERE service_id IS NOT NULL AND block_id IS NOT NULL
)
SELECT
    service_id,
    block_id,
    count(*) AS trips,
    min(layover) AS min_layover_s,
    coalesce(sum(layover) FILTER (layover > 0), 0)::BIGINT AS total_layover_s,
    count(*) FILTER (layover < 0) AS overlap_count
FROM gaps
GROUP BY service_id, block_id
HAVING count(*) >= 2
