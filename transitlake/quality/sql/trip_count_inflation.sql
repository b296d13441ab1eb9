WITH contents AS (
    SELECT trip_id, list(DISTINCT call ORDER BY call) AS content
    FROM (
        SELECT trip_id, {'n': stop_sequence, 's': stop_id, 'a': arrival_s, 'd': departure_s} AS call
        FROM stop_times
        WHERE stop_sequence IS NOT NULL AND stop_id IS NOT NULL
    )
    GROUP BY trip_id
),
counted AS (
    SELECT
        route_id,
        count(*) AS trip_rows,
        count(content) AS with_calls,
        count(DISTINCT (service_id, trip_id)) FILTER (content IS NOT NULL) AS ids,
        count(DISTINCT (service_id, content)) FILTER (content IS NOT NULL) AS distinct_runs
    FROM trips LEFT JOIN contents USING (trip_id)
    WHERE route_id IS NOT NULL
    GROUP BY route_id
)
SELECT
    route_id,
    trip_rows,
    trip_rows - with_calls AS rows_without_calls,
    with_calls - ids AS repeated_rows,
    ids - distinct_runs AS cloned_trips,
    distinct_runs
FROM counted
