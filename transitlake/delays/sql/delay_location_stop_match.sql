SELECT location, records, count(DISTINCT stop_id) AS stops, min(stop_id) AS stop_id
FROM (SELECT location, count(*) AS records FROM delays GROUP BY location)
JOIN named_sites ON text = location
LEFT JOIN stop_sites USING (site)
GROUP BY location, records
