-- Call k gets a time between the nearest known ones: a at call i and b at call j.
WITH numbered AS (
    SELECT
        trip_id,
        stop_sequence,
        min(stop_id) AS stop_id,
        coalesce(min(departure_s), min(arrival_s)) AS known,
        row_number() OVER (PARTITION BY trip_id ORDER BY stop_sequence) AS k
    FROM stop_times
    WHERE trip_id IS NOT NULL AND stop_sequence IS NOT NULL
    GROUP BY trip_id, stop_sequence
),
timed AS (SELECT trip_id, k, known FROM numbered WHERE known IS NOT NULL)
SELECT
    c.trip_id,
    stop_sequence,
    stop_id,
    coalesce(known, a + floor((b - a) * (k - i) / (j - i)))::INT AS time_s,
    known IS NULL AND time_s IS NOT NULL AS filled
FROM numbered c
ASOF LEFT JOIN timed AS earlier (trip_id, i, a) ON earlier.trip_id = c.trip_id AND k > i
ASOF LEFT JOIN timed AS later (trip_id, j, b) ON later.trip_id = c.trip_id AND k < j
