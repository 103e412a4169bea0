-- uses: latest_nodes, catalog_columns
SELECT node_id, system_name, layer, coalesce(still, false) AS personal_data, first_tagged_at
FROM latest_nodes LEFT JOIN (
    SELECT node_id, bool_or(latest) AS still, min(snapshot_at) AS first_tagged_at
    FROM catalog_columns WHERE col_name SIMILAR TO '[eE][mM][aA][iI][lL]' GROUP BY node_id) USING (node_id)
