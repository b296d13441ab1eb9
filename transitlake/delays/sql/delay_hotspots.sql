-- The three costliest locations of each route.
SELECT
    route,
    (row_number() OVER (PARTITION BY route ORDER BY sum(min_delay) DESC, place))::INT AS rank,
    place AS location,
    count(*) AS delay_records,
    sum(min_delay)::BIGINT AS total_minutes
FROM (SELECT route, regexp_replace(lower(location), ' +', ' ', 'g') AS place, min_delay FROM delays)
WHERE route IS NOT NULL AND place IS NOT NULL AND min_delay > 0
GROUP BY route, place
QUALIFY rank <= 3
