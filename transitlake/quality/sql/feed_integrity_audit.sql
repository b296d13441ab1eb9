-- Repeated, unknown and unused ids of the feed.
SELECT * FROM (
    SELECT 'repeated_route', route_id, count(*) FROM raw_routes
    GROUP BY route_id HAVING count(*) > 1
    UNION ALL
    SELECT 'repeated_trip', trip_id, count(*) FROM raw_trips GROUP BY trip_id HAVING count(*) > 1
    UNION ALL
    SELECT 'repeated_stop', stop_id, count(*) FROM raw_stops GROUP BY stop_id HAVING count(*) > 1
    UNION ALL
    SELECT 'unknown_route', t.route_id, count(*)
    FROM raw_trips t ANTI JOIN raw_routes o ON o.route_id = t.route_id GROUP BY t.route_id
    UNION ALL
    SELECT 'unknown_trip', t.trip_id, count(*)
    FROM raw_stop_times t ANTI JOIN raw_trips o ON o.trip_id = t.trip_id GROUP BY t.trip_id
    UNION ALL
    SELECT 'unknown_stop', t.stop_id, count(*)
    FROM raw_stop_times t ANTI JOIN raw_stops o ON o.stop_id = t.stop_id GROUP BY t.stop_id
    UNION ALL
    SELECT 'unknown_parent', t.parent_station, count(*)
    FROM raw_stops t ANTI JOIN raw_stops o ON o.stop_id = t.parent_station GROUP BY t.parent_station
    UNION ALL
    SELECT 'route_without_trips', t.route_id, count(*)
    FROM raw_routes t ANTI JOIN raw_trips o ON o.route_id = t.route_id GROUP BY t.route_id
    UNION ALL
    SELECT 'trip_without_stop_times', t.trip_id, count(*)
    FROM raw_trips t ANTI JOIN raw_stop_times o ON o.trip_id = t.trip_id GROUP BY t.trip_id
) AS found (problem, id, row_count)
WHERE id IS NOT NULL
