-- uses: match_by_business_id, match_by_name, reconcile_customers
WITH proposals AS (
    SELECT 'siret' AS strategy, cdcli, client_id FROM match_by_business_id
    UNION ALL SELECT 'nom', cdcli, client_id FROM erp_client LEFT JOIN match_by_name USING (cdcli)
    UNION ALL SELECT 'siret_puis_nom', cdcli, client_id FROM reconcile_customers),
tallies AS (
    SELECT strategy, count(*) FILTER (client_id = client_crm_id) AS tp,
           count(client_id) FILTER (client_id IS DISTINCT FROM client_crm_id) AS fp,
           count(client_crm_id) FILTER (client_id IS NULL) AS fn
    FROM (SELECT unnest(['siret', 'nom', 'siret_puis_nom']) AS strategy)
    LEFT JOIN (SELECT * FROM proposals JOIN erp_client USING (cdcli) WHERE revu) USING (strategy)
    GROUP BY strategy)
SELECT *, coalesce(tp / nullif(tp + fp, 0), 0) AS match_precision, coalesce(tp / nullif(tp + fn, 0), 0) AS match_recall,
       coalesce(2 * match_precision * match_recall / nullif(match_precision + match_recall, 0), 0) AS f1,
       match_precision > 0.75 AS passed
FROM tallies
