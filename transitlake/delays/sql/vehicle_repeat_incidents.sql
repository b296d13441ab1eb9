-- Events that follow one of the same vehicle and cause within 168 hours.
WITH gaps AS (
    SELECT
        vehicle,
        cause,
        date_diff('second', lag(moment) OVER (PARTITION BY vehicle, cause ORDER BY moment), moment)
            AS gap
    FROM delays
    WHERE vehicle > 0 AND cause IS NOT NULL AND moment IS NOT NULL
    GROUP BY vehicle, cause, moment
)
SELECT
    vehicle,
    cause,
    count(*) AS event_count,
    count(*) FILTER (gap <= 168 * 3600) AS repeats,
    min(gap) AS shortest_gap_s
FROM gaps
GROUP BY vehicle, cause
HAVING repeats > 0
