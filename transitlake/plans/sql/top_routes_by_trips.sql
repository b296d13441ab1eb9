-- The ten routes with the most trips.
SELECT
    (row_number() OVER (
        ORDER BY trip_count DESC, route_id, route_short_name NULLS LAST, route_long_name NULLS LAST
    ))::INT AS rank,
    *
FROM trip_counts
QUALIFY rank <= 10
