-- Every stop takes on the least label on any of its trips, until no label changes.
WITH RECURSIVE visits AS (
    SELECT DISTINCT trip_id, stop_id
    FROM raw_stop_times
    WHERE trip_id IS NOT NULL AND stop_id IS NOT NULL
),
labels (stop_id, component) USING KEY (stop_id) AS (
    SELECT DISTINCT stop_id, stop_id FROM visits
    UNION ALL
    SELECT b.stop_id, min(l.component)
    FROM labels l
    JOIN visits a ON a.stop_id = l.stop_id
    JOIN visits b ON b.trip_id = a.trip_id
    JOIN recurring.labels known ON known.stop_id = b.stop_id
    WHERE l.component < known.component
    GROUP BY b.stop_id
)
SELECT *, count(*) OVER (PARTITION BY component) AS component_stops FROM labels
