-- The archive, then one delay log per year.
SELECT (row_number() OVER (ORDER BY year NULLS FIRST))::INT AS plan_pos, *
FROM planned
