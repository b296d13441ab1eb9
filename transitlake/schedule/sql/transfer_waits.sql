-- Each arrival against every departure of another route from 2 to 30 minutes later.
WITH events AS (
    SELECT stop_id, service_id, route_id, trip_id, arrival_s, departure_s
    FROM trips JOIN stop_times USING (trip_id)
    WHERE stop_id IS NOT NULL AND service_id IS NOT NULL AND route_id IS NOT NULL
),
waits AS (
    SELECT a.stop_id, a.service_id, min(d.departure_s) - a.arrival_s AS wait
    FROM events a
    LEFT JOIN events d
        ON d.stop_id = a.stop_id
        AND d.service_id = a.service_id
        AND d.route_id <> a.route_id
        AND d.departure_s BETWEEN a.arrival_s + 120 AND a.arrival_s + 1800
    WHERE a.arrival_s IS NOT NULL
    GROUP BY a.stop_id, a.service_id, a.route_id, a.trip_id, a.arrival_s
)
SELECT stop_id, service_id, count(*) AS arrivals, count(wait) AS connected, avg(wait) AS mean_wait_s
FROM waits
GROUP BY stop_id, service_id
