-- uses: column_edges, column_paths
SELECT p.node_id, p.col_name, to_node AS origin_node_id, to_col AS origin_col_name, distance,
       EXISTS (SELECT 1 FROM column_paths l WHERE l.node_id = p.to_node AND l.col_name = p.to_col) AS origin_listed
FROM column_paths p ANTI JOIN column_edges e ON e.node_id = to_node AND e.col_name = to_col
WHERE distance > 0
