-- Every landed file of a planned resource, with its checksum.
SELECT
    p.*,
    checksum,
    path,
    CASE WHEN p.dataset = 'gtfs' THEN (
        SELECT list_sort(list(DISTINCT file_name))
        FROM feed_files f
        WHERE f.resource_id = p.resource_id
    ) END AS gtfs_files
FROM planned p JOIN landed USING (dataset, resource_id)
