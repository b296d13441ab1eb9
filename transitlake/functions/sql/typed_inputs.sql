WITH
-- The input tables with their text read by its forms. Unreadable values are null.
delays AS (
    SELECT
        _year AS year,
        CASE
            WHEN regexp_matches(report_date, '^ *0000-|/0000 *$') THEN NULL
            WHEN regexp_full_match(
                report_date,
                ' *\d{4}-\d\d?-\d\d?([ T]([01]?\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d+)?)?)? *'
            ) THEN try_strptime(regexp_extract(report_date, '\d+-\d+-\d+'), '%Y-%m-%d')
            WHEN regexp_full_match(report_date, ' *\d\d?/\d\d?/\d{4} *')
                THEN try_strptime(trim(report_date), '%m/%d/%Y')
            WHEN regexp_full_match(report_date, ' *\d\d?-[A-Za-z]{3}-\d\d *')
                THEN try_strptime(regexp_replace(trim(report_date), '(\d\d)$', '20\1'), '%d-%b-%Y')
        END::DATE AS date,
        CASE WHEN regexp_full_match("time", ' *([01]?\d|2[0-3]):[0-5]\d(:[0-5]\d)? *')
            THEN try_cast(trim("time") AS TIME)
        END AS clock,
        date + clock AS moment,
        nullif(regexp_extract(trim(route, ' '), '^\d+'), '') AS route,
        nullif(trim(location, ' '), '') AS location,
        nullif(trim(incident, ' '), '') AS incident,
        lower(nullif(trim(incident, ' '), '')) AS cause,
        nullif(trim(direction, ' '), '') AS direction,
        try_cast(regexp_extract(min_delay, '^ *([+-]?\d+) *$', 1) AS INT) AS min_delay,
        try_cast(regexp_extract(min_gap, '^ *([+-]?\d+) *$', 1) AS INT) AS min_gap,
        try_cast(regexp_extract(vehicle, '^ *([+-]?\d+) *$', 1) AS INT) AS vehicle,
        "time",
        "day"
    FROM raw_delay
),
routes AS (
    SELECT
        route_id,
        nullif(trim(route_short_name, ' '), '') AS route_short_name,
        nullif(trim(route_long_name, ' '), '') AS route_long_name,
        try_cast(regexp_extract(route_type, '^ *([+-]?\d+) *$', 1) AS INT) AS route_type
    FROM raw_routes
),
trips AS (
    SELECT
        route_id,
        trip_id,
        service_id,
        try_cast(regexp_extract(direction_id, '^ *([+-]?\d+) *$', 1) AS INT) AS direction_id
    FROM raw_trips
),
stop_times AS (
    SELECT
        trip_id,
        stop_id,
        try_cast(regexp_extract(stop_sequence, '^ *([+-]?\d+) *$', 1) AS INT) AS stop_sequence,
        arrival[1] * 3600 + arrival[2] * 60 + arrival[3] AS arrival_s,
        departure[1] * 3600 + departure[2] * 60 + departure[3] AS departure_s,
        try_cast(regexp_extract(shape_dist_traveled, '^ *([+-]?\d+(\.\d+)?) *$', 1) AS DOUBLE) AS km
    FROM (
        SELECT
            *,
            CASE WHEN regexp_full_match(arrival_time, ' *\d\d?:[0-5]\d:[0-5]\d *')
                THEN try_cast(string_split(arrival_time, ':') AS INT[])
            END AS arrival,
            CASE WHEN regexp_full_match(departure_time, ' *\d\d?:[0-5]\d:[0-5]\d *')
                THEN try_cast(string_split(departure_time, ':') AS INT[])
            END AS departure
        FROM raw_stop_times
    )
),
-- Notions that several statements share.
calls AS (
    SELECT DISTINCT trip_id, stop_sequence, stop_id
    FROM stop_times
    WHERE trip_id IS NOT NULL AND stop_sequence IS NOT NULL AND stop_id IS NOT NULL
),
spans AS (
    SELECT trip_id, min(departure_s) AS start_s, max(arrival_s) AS end_s, max(km) AS km
    FROM stop_times
    GROUP BY trip_id
    HAVING end_s > start_s
),
named_sites AS (
    SELECT
        text,
        nullif(array_to_string(list_sort(list_distinct([
            lower(word) FOR word IN regexp_extract_all(text, '[\pL\p{Nd}]+')
            IF lower(word) NOT IN ('at', 'and', 'ave', 'rd', 'st', 'blvd', 'dr', 'way')
        ])), ' '), '') AS site
    FROM (SELECT location AS text FROM delays UNION SELECT trim(stop_name, ' ') FROM raw_stops)
),
stop_sites AS (
    SELECT DISTINCT stop_id, text AS stop_name, site
    FROM raw_stops JOIN named_sites ON text = trim(stop_name, ' ')
    WHERE stop_id IS NOT NULL AND site IS NOT NULL
),
trip_counts AS (
    SELECT route_id, route_short_name, route_long_name, count(*) AS trip_count
    FROM routes JOIN trips USING (route_id)
    GROUP BY ALL
),
route_means AS (
    -- Rounding half away from zero, in whole hundredths.
    SELECT
        route,
        count(*) AS delay_records,
        sum(min_delay)::BIGINT AS total_minutes,
        (
            sign(total_minutes)
            * ((200 * abs(total_minutes) + delay_records) // (2 * delay_records)) * 0.01
        )::DECIMAL(21, 2) AS avg_delay_minutes
    FROM delays
    WHERE route IS NOT NULL AND min_delay IS NOT NULL
    GROUP BY route
),
planned AS (
    SELECT
        dataset,
        CASE
            WHEN dataset <> 'delay' THEN NULL
            WHEN name = 'Bus Delay Data since 2025.csv' THEN 2025
            WHEN regexp_full_match(lower(name), 'bus-delay-data-\d{4}') THEN right(name, 4)::INT
        END AS year,
        resource_id,
        name,
        upper(coalesce(format, '')) AS format,
        url,
        last_modified
    FROM catalog_resources
    WHERE (dataset = 'gtfs' AND upper(format) = 'ZIP') OR year BETWEEN 2014 AND 2025
    QUALIFY row_number() OVER (PARTITION BY year ORDER BY if(dataset = 'gtfs', pos, -pos)) = 1
),
landed AS (
    SELECT 'gtfs' AS dataset, resource_id, path, sha256(content) AS checksum FROM feed_files
    UNION ALL
    SELECT 'delay', resource_id, path, sha256(content) FROM delay_files
)
