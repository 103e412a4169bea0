-- uses: reconcile_customers
WITH judged AS (
    SELECT r.*, client_crm_id,
           CASE WHEN revu IS NOT TRUE THEN NULL
                WHEN client_crm_id IS NOT DISTINCT FROM r.client_id THEN 'confirmed'
                WHEN client_crm_id IS NULL THEN 'removed'
                WHEN client_crm_id NOT IN (SELECT c.client_id FROM crm_client c) THEN 'unknown_customer'
                WHEN r.client_id IS NULL THEN 'added' ELSE 'corrected' END AS decision
    FROM reconcile_customers r JOIN erp_client USING (cdcli))
SELECT cdcli, client_id, methode, score, client_id AS proposed_id, decision
FROM judged WHERE decision IS NULL OR decision IN ('confirmed', 'unknown_customer')
UNION ALL
SELECT cdcli, client_crm_id, 'revue', if(decision = 'removed', 0, 100), client_id, decision
FROM judged WHERE decision IN ('added', 'corrected', 'removed')
