-- uses: latest_nodes, catalog_columns
WITH pointers AS (
    SELECT DISTINCT node_id, system_name, col_name, lower(col_name[:-4]) AS stem
    FROM catalog_columns JOIN latest_nodes USING (snapshot_at, node_id, layer)
    WHERE layer = 'raw' AND suffix(col_name, '_id')),
guesses AS (
    SELECT p.node_id, col_name, t.node_id AS ref_node_id
    FROM pointers p JOIN latest_nodes t USING (system_name)
    WHERE t.layer = 'raw' AND lower(node_name) IN (stem, stem || 's')
    QUALIFY row_number() OVER (PARTITION BY p.node_id, col_name ORDER BY length(lower(node_name)), t.node_id DESC) = 1)
SELECT *, 'id' AS ref_col_name FROM guesses
WHERE ref_node_id <> node_id AND ref_node_id IN (SELECT node_id FROM catalog_columns WHERE latest AND col_name = 'id')
