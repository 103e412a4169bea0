-- A breadth-first search: a pair is kept at the first step that reaches it.
-- uses: latest_nodes
WITH RECURSIVE edges AS (SELECT node_id AS reader, unnest(deps) AS source FROM latest_nodes),
paths (node_id, upstream_id, distance) USING KEY (node_id, upstream_id) AS (
    SELECT node_id, node_id, 0 FROM latest_nodes
    UNION ALL
    SELECT DISTINCT p.node_id, source, p.distance + 1
    FROM paths p JOIN edges ON reader = p.upstream_id
    ANTI JOIN recurring.paths seen ON seen.node_id = p.node_id AND seen.upstream_id = source
    WHERE source IS NOT NULL)
SELECT paths.*, layer AS upstream_layer FROM paths LEFT JOIN latest_nodes ON latest_nodes.node_id = upstream_id
WHERE distance > 0
