-- The distinct stop sequences of each route, ranked by use.
WITH sequences AS (
    SELECT trip_id, list(stop_id ORDER BY stop_sequence, stop_id) AS stops
    FROM calls
    GROUP BY trip_id
)
SELECT
    route_id,
    (row_number() OVER (
        PARTITION BY route_id ORDER BY count(DISTINCT trip_id) DESC, min(trip_id)
    ))::INT AS pattern_rank,
    stops,
    count(DISTINCT trip_id) AS trips
FROM raw_trips JOIN sequences USING (trip_id)
WHERE route_id IS NOT NULL
GROUP BY route_id, stops
