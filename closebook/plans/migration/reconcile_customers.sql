-- SQL can't score names, so the caller provides match_by_name (cdcli, client_id, score).
-- uses: match_by_business_id, match_by_name
SELECT cdcli, coalesce(i.client_id, n.client_id) AS client_id,
       CASE WHEN i.client_id IS NOT NULL THEN 'siret' WHEN n.client_id IS NOT NULL THEN 'nom' END AS methode,
       coalesce(i.score, n.score, 0) AS score
FROM match_by_business_id i LEFT JOIN match_by_name n USING (cdcli)
