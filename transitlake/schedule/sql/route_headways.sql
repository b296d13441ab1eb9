-- Gaps between neighbouring departures.
WITH departures AS (
    SELECT DISTINCT route_id, service_id, direction_id, stop_id, trip_id, departure_s
    FROM trips JOIN stop_times USING (trip_id)
),
gaps AS (
    SELECT *, departure_s - lag(departure_s) OVER (
        PARTITION BY route_id, service_id, direction_id, stop_id ORDER BY departure_s
    ) AS gap
    FROM departures
    WHERE COLUMNS(*) IS NOT NULL
)
SELECT
    route_id,
    service_id,
    direction_id,
    stop_id,
    count(*) AS departures,
    min(gap) AS min_gap_s,
    max(gap) AS max_gap_s,
    avg(gap) AS mean_gap_s,
    sum(gap::BIGINT * gap) / nullif(2 * sum(gap), 0) AS expected_wait_s
FROM gaps
GROUP BY route_id, service_id, direction_id, stop_id
HAVING count(*) >= 2
