-- uses: accepted_sales
SELECT * EXCLUDE (vente_id), count(*) AS entries, min(vente_id) AS first_vente_id, max(vente_id) AS last_vente_id,
       sum(montant_reel) - min(montant_reel) AS excess
FROM accepted_sales GROUP BY ALL HAVING count(*) > 1
