-- Trips with too few calls, clashing sequence numbers or time running backwards.
WITH merged AS (
    SELECT
        trip_id,
        stop_sequence,
        count(DISTINCT stop_id) AS stops,
        min(arrival_s) AS arrives,
        max(departure_s) AS departs,
        arrives IS NOT NULL AND departs IS NOT NULL AS timed
    FROM stop_times
    WHERE trip_id IS NOT NULL AND stop_sequence IS NOT NULL
    GROUP BY trip_id, stop_sequence
),
stepped AS (
    SELECT *, lag(departs) OVER (PARTITION BY trip_id, timed ORDER BY stop_sequence) AS departed
    FROM merged
)
SELECT
    trip_id,
    count(*) AS calls,
    count(*) FILTER (stops > 1) AS clashes,
    count(*) FILTER (timed AND arrives < departed) AS backward_steps
FROM stepped
GROUP BY trip_id
HAVING calls < 2 OR clashes > 0 OR backward_steps > 0
