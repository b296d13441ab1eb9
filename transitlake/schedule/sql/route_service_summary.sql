-- Trips, first and last times, hours and distance per route and service.
SELECT
    route_id,
    service_id,
    count(*) AS trips,
    min(start_s) AS first_start_s,
    max(end_s) AS last_end_s,
    sum(end_s - start_s) / 3600 AS service_hours,
    sum(km) AS service_km
FROM (SELECT DISTINCT route_id, service_id, trip_id FROM trips) JOIN spans USING (trip_id)
WHERE route_id IS NOT NULL AND service_id IS NOT NULL
GROUP BY route_id, service_id
