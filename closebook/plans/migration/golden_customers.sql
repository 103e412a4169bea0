-- uses: accepted_customers, reconcile_customers
SELECT *, 'CRM' AS source FROM accepted_customers
UNION ALL
SELECT (SELECT greatest(max(client_id), 10000) FROM crm_client) + row_number() OVER (ORDER BY min(cdcli)),
       min(cdcli), rscli, NULL, NULL, 'ERP_LEGACY_ONLY'
FROM erp_client JOIN reconcile_customers USING (cdcli)
WHERE client_id IS NULL
GROUP BY rscli
