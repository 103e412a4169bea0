-- uses: latest_nodes, lineage_upstream
SELECT n.node_id, count(*) FILTER (distance = 1) AS direct_dependants, count(distance) AS all_dependants,
       count(*) FILTER (d.layer = 'mart') AS mart_dependants, count(DISTINCT d.system_name) AS systems_reached,
       coalesce(max(distance), 0) AS max_distance
FROM latest_nodes n LEFT JOIN lineage_upstream u ON u.upstream_id = n.node_id LEFT JOIN latest_nodes d
    ON d.node_id = u.node_id
GROUP BY n.node_id
