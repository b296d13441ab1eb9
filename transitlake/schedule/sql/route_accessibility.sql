WITH runs AS (
    SELECT
        route_id,
        trip_id,
        max(regexp_extract(wheelchair_accessible, '^ *\+?0*([12]) *$', 1)) AS code
    FROM raw_trips
    WHERE route_id IS NOT NULL AND trip_id IS NOT NULL
    GROUP BY ALL
),
stated AS (
    SELECT
        stop_id,
        nullif(max(regexp_extract(wheelchair_boarding, '^ *\+?0*([12]) *$', 1)), '') AS code,
        min(parent_station) AS station
    FROM raw_stops
    GROUP BY stop_id
),
visits AS (
    SELECT DISTINCT
        route_id,
        runs.trip_id,
        stop_times.stop_id,
        runs.code = '1' AS by_vehicle,
        coalesce(own.code, station.code) = '1' AS at_stop
    FROM runs
    LEFT JOIN stop_times USING (trip_id)
    LEFT JOIN stated own ON own.stop_id = stop_times.stop_id
    LEFT JOIN stated station ON station.stop_id = own.station
)
SELECT
    route_id,
    count(DISTINCT trip_id) AS trips,
    count(DISTINCT trip_id) FILTER (by_vehicle) AS accessible_trips,
    count(DISTINCT stop_id) AS stops,
    count(DISTINCT stop_id) FILTER (at_stop) AS accessible_stops,
    count(stop_id) FILTER (by_vehicle AND at_stop) / nullif(count(stop_id), 0) AS step_free_share
FROM visits
GROUP BY route_id
