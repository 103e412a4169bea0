-- The catalog's newest snapshot.
SELECT * FROM catalog_node WHERE snapshot_at = (SELECT max(snapshot_at) FROM catalog_node)
