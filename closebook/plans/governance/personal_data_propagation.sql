-- uses: latest_nodes, column_paths
SELECT node_id, col_name, layer, distance, to_node AS nearest_node_id
FROM column_paths JOIN latest_nodes USING (node_id)
WHERE to_col SIMILAR TO '[eE][mM][aA][iI][lL]' AND (to_node, to_col) IN (SELECT (node_id, col_name) FROM column_paths)
QUALIFY row_number() OVER (PARTITION BY node_id, col_name ORDER BY distance, to_node) = 1
