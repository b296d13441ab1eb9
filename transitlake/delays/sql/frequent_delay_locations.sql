-- Locations with at least one in 500 of the located records.
SELECT lower(location) AS location, count(*) AS approx_records
FROM delays
WHERE location IS NOT NULL
GROUP BY 1
HAVING 500 * count(*) >= (SELECT count(location) FROM delays)
