-- uses: accepted_customers, checked_legacy_lines
SELECT *, rejected / nullif(total, 0) AS reject_rate,
       IF(flow = 'crm/dim_client', rejected = 0, rejected > 0.01 * total AND rejected < 0.03 * total) AS passed
FROM (
    SELECT 'crm/dim_client' AS flow, count(*) AS total, count(*) - (SELECT count(*) FROM accepted_customers) AS rejected
    FROM crm_client
    UNION ALL
    SELECT 'erp_legacy/vente_ligne_brute', count(*), count(*) FILTER (NOT accepted) FROM checked_legacy_lines)
