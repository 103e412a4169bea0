-- Each listed column of the newest snapshot with the columns it derives from directly.
-- uses: catalog_columns
SELECT node_id, col_name, origin.node_id AS from_node, origin.col_name AS from_col
FROM (SELECT *, unnest(upstream) AS origin FROM catalog_columns WHERE latest AND col_name IS NOT NULL)
WHERE from_node IS NOT NULL AND from_col IS NOT NULL
