-- Accepted sales summed per month, centre and account.
-- uses: accepted_sales
SELECT date_trunc('month', date_vente)::DATE AS periode, centre_cout_id, compte_id,
       sum(montant_reel)::DECIMAL(28, 2) AS montant_reel, count(*) AS sale_count
FROM accepted_sales GROUP BY ALL
