SELECT DISTINCT moment, route, location, incident, direction, min_delay, min_gap, vehicle
FROM delays
WHERE moment IS NOT NULL
