-- Try every ride from every stop whose time improved, until none does.
WITH RECURSIVE origin AS (
    SELECT stop_id
    FROM raw_stop_times
    WHERE stop_id IS NOT NULL
    GROUP BY stop_id
    ORDER BY count(*) DESC, stop_id
    LIMIT 1
),
weekday_calls AS (
    SELECT * FROM stop_times
    WHERE stop_id IS NOT NULL AND trip_id IN (SELECT trip_id FROM trips WHERE service_id = '1')
),
reached (stop_id, arrival_s) USING KEY (stop_id) AS (
    SELECT stop_id, 28800 FROM origin
    UNION ALL
    SELECT b.stop_id, min(b.arrival_s)
    FROM reached r
    JOIN weekday_calls a ON a.stop_id = r.stop_id AND a.departure_s >= r.arrival_s
    JOIN weekday_calls b
        ON b.trip_id = a.trip_id
        AND b.stop_sequence > a.stop_sequence
        AND b.arrival_s >= a.departure_s
    ANTI JOIN recurring.reached known
        ON known.stop_id = b.stop_id AND known.arrival_s <= b.arrival_s
    GROUP BY b.stop_id
)
SELECT * FROM reached
