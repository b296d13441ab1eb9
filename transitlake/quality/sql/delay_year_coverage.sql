-- Repeats, misfiled dates, wrong weekdays and empty days of each loaded year.
WITH originals AS (
    SELECT _year AS year, count(*) AS different
    FROM (
        SELECT DISTINCT * EXCLUDE (_source_file, _resource_last_modified, _ingested_at)
        FROM raw_delay
    )
    GROUP BY _year
)
SELECT
    year,
    count(*) AS records,
    count(*) - different AS repeats,
    count(*) - count(date) AS undated,
    count(*) FILTER (year(date) <> year) AS outside_year,
    count(*) FILTER (lower(nullif(trim("day", ' '), '')) <> lower(dayname(date))) AS wrong_weekday,
    min(date) AS first_date,
    max(date) AS last_date,
    (dayofyear(make_date(year, 12, 31)) - count(DISTINCT date) FILTER (year(date) = year))::INT
        AS missing_days
FROM delays JOIN originals USING (year)
GROUP BY year, different
