-- The peak is at some trip's start, so count the trips under way at each start.
WITH runs AS (
    SELECT DISTINCT service_id, unnest([route_id, NULL]) AS scope, trip_id, start_s, end_s
    FROM trips JOIN spans USING (trip_id)
    WHERE route_id IS NOT NULL AND service_id IS NOT NULL
)
SELECT s.service_id, s.scope AS route_id, count(*) AS peak_trips, s.start_s AS peak_at_s
FROM (SELECT DISTINCT service_id, scope, start_s FROM runs) s
JOIN runs r
    ON r.service_id = s.service_id
    AND r.scope IS NOT DISTINCT FROM s.scope
    AND r.start_s <= s.start_s AND s.start_s < r.end_s
GROUP BY s.service_id, s.scope, s.start_s
QUALIFY row_number() OVER (
    PARTITION BY s.service_id, s.scope ORDER BY peak_trips DESC, peak_at_s
) = 1
