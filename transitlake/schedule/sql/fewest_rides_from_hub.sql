-- Breadth-first search from the busiest stop, one ride at a time.
WITH RECURSIVE origin AS (
    SELECT stop_id
    FROM stop_times
    WHERE trip_id IS NOT NULL AND stop_sequence IS NOT NULL AND stop_id IS NOT NULL
    GROUP BY stop_id
    ORDER BY count(*) DESC, stop_id
    LIMIT 1
),
reached (stop_id, rides) USING KEY (stop_id) AS (
    SELECT stop_id, 0 FROM origin
    UNION ALL
    SELECT DISTINCT b.stop_id, r.rides + 1
    FROM reached r
    JOIN calls a ON a.stop_id = r.stop_id
    JOIN calls b ON b.trip_id = a.trip_id AND b.stop_sequence > a.stop_sequence
    ANTI JOIN recurring.reached known ON known.stop_id = b.stop_id
)
SELECT DISTINCT stop_id, rides FROM calls LEFT JOIN reached USING (stop_id)
