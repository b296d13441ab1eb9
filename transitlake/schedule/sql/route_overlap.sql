-- Pairs of routes by the directed links between stops that both run along.
WITH moves AS (
    SELECT
        trip_id,
        stop_id AS here,
        lead(stop_id) OVER (PARTITION BY trip_id ORDER BY stop_sequence, stop_id) AS there
    FROM calls
),
links AS (
    SELECT route_id, here, there, count(*) OVER (PARTITION BY route_id) AS size
    FROM moves JOIN trips USING (trip_id)
    WHERE here <> there
    GROUP BY route_id, here, there
)
SELECT
    a.route_id AS route_a,
    b.route_id AS route_b,
    count(*) AS shared_links,
    count(*) / (a.size + b.size - count(*)) AS jaccard
FROM links a JOIN links b USING (here, there)
WHERE a.route_id < b.route_id
GROUP BY a.route_id, b.route_id, a.size, b.size
