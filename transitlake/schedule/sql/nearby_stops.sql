-- Pairs of stops within 250 m. No such pair is 0.003 degrees of latitude apart.
WITH places AS (
    SELECT
        stop_id,
        try_cast(regexp_extract(stop_lat, '^ *([+-]?\d+(\.\d+)?) *$', 1) AS DOUBLE) AS lat,
        try_cast(regexp_extract(stop_lon, '^ *([+-]?\d+(\.\d+)?) *$', 1) AS DOUBLE) AS lon
    FROM raw_stops
    WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
)
SELECT
    a.stop_id AS stop_a,
    b.stop_id AS stop_b,
    min(2 * 6371000 * asin(least(1, sqrt(
        sin(radians(b.lat - a.lat) / 2) ^ 2
        + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ^ 2
    )))) AS distance_m
FROM places a JOIN places b ON b.lat BETWEEN a.lat - 0.003 AND a.lat + 0.003
WHERE a.stop_id < b.stop_id
GROUP BY stop_a, stop_b
HAVING distance_m <= 250
