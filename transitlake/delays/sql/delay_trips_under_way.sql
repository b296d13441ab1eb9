-- Each moment against the trips of its day and of the four before, as feed times reach 99:59:59.
WITH moments AS (
    SELECT route, moment, count(*) AS records
    FROM delays
    WHERE route IS NOT NULL AND moment IS NOT NULL
    GROUP BY route, moment
),
service_days AS (
    SELECT
        *,
        moment::DATE - back::INT AS service_day,
        CASE isodow(service_day) WHEN 6 THEN '2' WHEN 7 THEN '3' ELSE '1' END AS service,
        date_diff('second', service_day::TIMESTAMP, moment) AS into_day
    FROM moments, range(5) AS days (back)
),
runs AS (FROM routes JOIN trips USING (route_id) JOIN spans USING (trip_id))
SELECT route, moment, records, count(DISTINCT trip_id) AS trips_under_way
FROM service_days
LEFT JOIN runs
    ON route_short_name = route
    AND service_id = service
    AND start_s <= into_day AND into_day < end_s
GROUP BY route, moment, records
