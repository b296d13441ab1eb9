-- A record more than an hour after the one before starts an episode.
WITH marked AS (
    SELECT
        *,
        moment > lag(moment) OVER (PARTITION BY route ORDER BY moment) + INTERVAL 1 HOUR AS opens
    FROM delays
    WHERE route IS NOT NULL AND moment IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY route ORDER BY moment) AS episode
    FROM marked
)
SELECT
    route,
    min(moment) AS started_at,
    max(moment) AS ended_at,
    count(*) AS records,
    coalesce(sum(min_delay), 0)::BIGINT AS total_minutes,
    count(DISTINCT vehicle) FILTER (vehicle > 0) AS vehicles
FROM numbered
GROUP BY route, episode
