-- uses: accepted_sales, budget_variance
WITH customers AS (
    SELECT date_trunc('month', date_vente)::DATE AS periode, centre_cout_id, compte_id, client_id,
           sum(montant_reel) AS montant, count(*) AS sale_count
    FROM accepted_sales GROUP BY ALL),
flagged AS (SELECT DISTINCT periode, centre_cout_id, compte_id, montant_reel FROM budget_variance
    WHERE abs(ecart_pct) > 20)
SELECT periode, centre_cout_id, compte_id,
       row_number() OVER (PARTITION BY periode, centre_cout_id, compte_id ORDER BY montant DESC, client_id)::INT
           AS position,
       client_id, libelle AS client, montant, sale_count, montant::DOUBLE / montant_reel AS actual_share
FROM customers JOIN flagged USING (periode, centre_cout_id, compte_id) LEFT JOIN crm_client USING (client_id)
QUALIFY position <= 3
