-- One row per snapshot, table and column position.
SELECT snapshot_at, snapshot_at = (SELECT max(snapshot_at) FROM catalog_node) AS latest, node_id, layer, position, col.*
FROM (SELECT *, unnest(cols) AS col, generate_subscripts(cols, 1)::INT AS position FROM catalog_node)
