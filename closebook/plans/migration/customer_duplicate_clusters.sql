-- SQL can't apply NFKD, so the caller provides normalize_names (origin, record_id, normalized).
-- uses: normalize_names
WITH RECURSIVE records AS (
    SELECT origin || ':' || record_id AS record_key, nullif(normalized, '') AS name, nullif(siret, '') AS siret
    FROM normalize_names JOIN (
        SELECT 'CRM' AS origin, client_id::VARCHAR AS record_id, siret FROM crm_client
        UNION ALL SELECT 'ERP', cdcli, siret FROM erp_client) USING (origin, record_id)),
links AS (
    SELECT a.record_key AS one, b.record_key AS other FROM records a JOIN records b USING (name)
    UNION SELECT a.record_key, b.record_key FROM records a JOIN records b USING (siret)),
reach (record_key, member) AS (
    SELECT record_key, record_key FROM records
    UNION SELECT record_key, other FROM reach JOIN links ON one = member)
SELECT record_key, min(member) AS cluster_key, count(*) AS cluster_size,
       count(*) FILTER (member LIKE 'CRM:%') AS crm_records
FROM reach GROUP BY record_key
