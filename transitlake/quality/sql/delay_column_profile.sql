-- Nulls, blanks, distinct values and lengths of each source column per year.
SELECT
    _year AS year,
    column_name,
    count(*) AS records,
    count(*) - count(cell) AS null_values,
    count(*) FILTER (trim(cell, ' ') = '') AS blank_values,
    count(DISTINCT cell) AS distinct_values,
    max(length(cell))::INT AS max_length
FROM raw_delay UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
    report_date, route, "time", "day", location, incident, min_delay, min_gap, direction, vehicle
))
GROUP BY _year, column_name
