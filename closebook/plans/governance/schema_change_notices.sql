-- uses: catalog_columns
WITH steps AS (
    SELECT snapshot_at AS later, lag(snapshot_at) OVER (ORDER BY snapshot_at) AS earlier
    FROM catalog_node GROUP BY snapshot_at QUALIFY earlier IS NOT NULL),
firsts AS (
    SELECT * FROM catalog_columns WHERE col_name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY snapshot_at, node_id, col_name ORDER BY position) = 1)
SELECT later AS snapshot_at, node_id, col_name,
       CASE WHEN o.position IS NULL THEN 'added' WHEN n.position IS NULL THEN 'removed' ELSE 'retyped' END
           AS change_type,
       o.col_type AS old_type, n.col_type AS new_type,
       'Changement de schema detecte — modele: ' || node_id || ', type: ' || change_type AS message
FROM (SELECT * FROM firsts JOIN steps ON snapshot_at = earlier) o
FULL JOIN (SELECT * FROM firsts JOIN steps ON snapshot_at = later) n USING (later, node_id, col_name)
WHERE o.position IS NULL OR n.position IS NULL OR o.col_type IS DISTINCT FROM n.col_type
