-- SQL can't score names, so the caller provides nearest_by_name (cdcli, client_id, score), however low the score.
-- uses: match_by_business_id, nearest_by_name
WITH tried AS (
    SELECT unnest(range(1, 101)) AS threshold, i.client_id AS by_siret, n.client_id AS by_name, n.score, client_crm_id
    FROM erp_client JOIN match_by_business_id i USING (cdcli) LEFT JOIN nearest_by_name n USING (cdcli) WHERE revu),
proposals AS (SELECT *, coalesce(by_siret, if(round(score, 6) >= threshold, by_name, NULL)) AS client_id FROM tried),
tallies AS (
    SELECT threshold, count(*) FILTER (client_id = client_crm_id) AS tp,
           count(client_id) FILTER (client_id IS DISTINCT FROM client_crm_id) AS fp,
           count(client_crm_id) FILTER (client_id IS NULL) AS fn
    FROM proposals GROUP BY threshold)
SELECT *, coalesce(tp / nullif(tp + fp, 0), 0) AS match_precision, coalesce(tp / nullif(tp + fn, 0), 0) AS match_recall,
       coalesce(2 * match_precision * match_recall / nullif(match_precision + match_recall, 0), 0) AS f1,
       match_precision > 0.75 AS passed, threshold = 85 AS in_use
FROM tallies
