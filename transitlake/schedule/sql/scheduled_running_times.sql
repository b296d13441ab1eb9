WITH timed AS (
    SELECT
        trip_id,
        stop_sequence,
        min(stop_id) AS stop,
        min(arrival_s) AS arrives,
        max(departure_s) AS leaves
    FROM stop_times
    WHERE trip_id IS NOT NULL AND stop_sequence IS NOT NULL
    GROUP BY ALL
    HAVING stop IS NOT NULL AND arrives IS NOT NULL AND leaves IS NOT NULL
),
runs AS (
    SELECT
        lag(stop) OVER trip AS from_stop,
        stop AS to_stop,
        arrives - lag(leaves) OVER trip AS run_s
    FROM timed
    WINDOW trip AS (PARTITION BY trip_id ORDER BY stop_sequence)
),
positions AS (
    SELECT
        stop_id,
        radians(try_cast(regexp_extract(stop_lat, '^ *([+-]?\d+(\.\d+)?) *$', 1) AS DOUBLE)) AS lat,
        radians(try_cast(regexp_extract(stop_lon, '^ *([+-]?\d+(\.\d+)?) *$', 1) AS DOUBLE)) AS lon
    FROM raw_stops
    WHERE abs(lat) <= radians(90) AND abs(lon) <= radians(180)
    QUALIFY row_number() OVER (PARTITION BY stop_id ORDER BY lat, lon) = 1
)
SELECT
    from_stop,
    to_stop,
    count(*) AS runs,
    min(run_s) AS min_run_s,
    avg(run_s) AS mean_run_s,
    max(run_s) AS max_run_s,
    any_value(2 * 6371000 * asin(sqrt(
        sin((b.lat - a.lat) / 2) ^ 2 + cos(a.lat) * cos(b.lat) * sin((b.lon - a.lon) / 2) ^ 2
    ))) AS distance_m,
    3.6 * distance_m / nullif(mean_run_s, 0) AS mean_speed_kmh
FROM runs
LEFT JOIN positions a ON a.stop_id = from_stop
LEFT JOIN positions b ON b.stop_id = to_stop
WHERE from_stop <> to_stop AND run_s >= 0
GROUP BY from_stop, to_stop
