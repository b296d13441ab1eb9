-- The cleaned delay records, provided that every value is readable.
SELECT
    date AS report_date, route, "time", "day", location, incident,
    min_delay, min_gap, direction, vehicle, year
FROM delays
