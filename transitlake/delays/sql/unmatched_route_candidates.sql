WITH unmatched AS (
    SELECT route, site
    FROM delays
    LEFT JOIN (FROM named_sites SEMI JOIN stop_sites USING (site)) ON text = location
    ANTI JOIN routes ON route_short_name = route AND route_id IS NOT NULL
    WHERE route IS NOT NULL
),
numbers AS (
    SELECT route, count(*) AS records, count(DISTINCT site) AS sites FROM unmatched GROUP BY route
),
served AS (
    SELECT route_id, site, count(*) OVER (PARTITION BY route_id) AS route_sites
    FROM routes
    JOIN trips USING (route_id)
    JOIN stop_times USING (trip_id)
    JOIN stop_sites USING (stop_id)
    GROUP BY route_id, site
),
best AS (
    SELECT route, route_id AS gtfs_route_id, count(DISTINCT site) AS shared_sites
    FROM unmatched JOIN served USING (site) JOIN numbers USING (route)
    GROUP BY route, route_id, route_sites, sites
    HAVING shared_sites >= 3 AND 2 * shared_sites > sites
    QUALIFY row_number() OVER (
        PARTITION BY route ORDER BY shared_sites DESC, route_sites, route_id
    ) = 1
)
SELECT route, records, sites, gtfs_route_id, shared_sites
FROM numbers LEFT JOIN best USING (route)
