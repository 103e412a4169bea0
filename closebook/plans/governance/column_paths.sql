-- Each listed column with every column it reaches, itself included, by the fewest steps.
-- uses: catalog_columns, column_edges
WITH RECURSIVE paths (node_id, col_name, to_node, to_col, distance) USING KEY (node_id, col_name, to_node, to_col) AS (
    SELECT DISTINCT node_id, col_name, node_id, col_name, 0 FROM catalog_columns WHERE latest AND col_name IS NOT NULL
    UNION ALL
    SELECT DISTINCT p.node_id, p.col_name, from_node, from_col, p.distance + 1
    FROM paths p JOIN column_edges e ON e.node_id = p.to_node AND e.col_name = p.to_col
    ANTI JOIN recurring.paths seen
        ON seen.node_id = p.node_id AND seen.col_name = p.col_name AND seen.to_node = from_node
            AND seen.to_col = from_col)
SELECT * FROM paths
