-- uses: unified_sales, accepted_budget
WITH actuals AS (
    SELECT date_trunc('month', date_vente)::DATE AS periode, centre_cout_id, compte_id,
           sum(montant_reel) AS montant_reel
    FROM unified_sales GROUP BY ALL)
SELECT periode, centre_cout_id, compte_id, montant_reel, montant_budget, montant_reel - montant_budget AS ecart,
       (((2000 * ecart + sign(ecart) * montant_budget) * 100)::HUGEINT
           // (200 * montant_budget)::HUGEINT)::DECIMAL(28, 0) * 0.1 AS ecart_pct
FROM actuals FULL JOIN accepted_budget USING (periode, centre_cout_id, compte_id)
