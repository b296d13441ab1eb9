WITH numbered AS (
    SELECT
        _year,
        try_cast(regexp_extract(min_delay, '^ *([+-]?\d+) *$', 1) AS INT) AS minutes,
        row_number() OVER (
            PARTITION BY _year, report_date, route, "time", "day", location, incident, min_delay,
                min_gap, direction, vehicle
        ) AS copy_no
    FROM raw_delay
),
judged AS (
    SELECT
        scope,
        rule,
        minutes,
        (copy_no = 1 OR rule NOT IN ('without repeats', 'all three'))
            AND (minutes > 0 OR rule NOT IN ('only positive', 'all three'))
            AND (minutes <> 999 OR rule NOT IN ('without placeholders', 'all three')) AS counts
    FROM
        numbered,
        unnest([_year::VARCHAR, 'all']) AS scopes(scope),
        unnest([
            'as published', 'without repeats', 'only positive', 'without placeholders', 'all three'
        ]) AS rules(rule)
    WHERE minutes IS NOT NULL
),
totals AS (
    SELECT scope, rule, count(*) FILTER (counts) AS n, sum(minutes) FILTER (counts)::BIGINT AS total
    FROM judged
    GROUP BY ALL
)
SELECT
    scope,
    rule,
    n AS delay_records,
    (sign(total) * ((200 * abs(total) + n) // (2 * n)) * 0.01)::DECIMAL(21, 2) AS avg_delay_minutes
FROM totals
