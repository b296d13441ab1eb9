-- Planned resources by whether their files differ from their last logged loads.
WITH last_loads AS (
    SELECT resource_id, resource_name AS path, checksum, last_modified
    FROM ingestion_log
    WHERE status = 'loaded'
    QUALIFY row_number() OVER (PARTITION BY resource_id, path ORDER BY loaded_at DESC, id DESC) = 1
)
SELECT
    p.resource_id,
    p.dataset,
    p.year,
    count(f.path) AS files,
    files - count(*) FILTER (
        w.checksum = f.checksum
        AND epoch_us(w.last_modified) IS NOT DISTINCT FROM epoch_us(p.last_modified::TIMESTAMP)
    ) AS changed_files,
    CASE WHEN files = 0 THEN 'missing' WHEN changed_files = 0 THEN 'skip' ELSE 'load' END AS action
FROM planned p
LEFT JOIN landed f ON f.dataset = p.dataset AND f.resource_id = p.resource_id
LEFT JOIN last_loads w ON w.resource_id = f.resource_id AND w.path = f.path
GROUP BY p.resource_id, p.dataset, p.year
