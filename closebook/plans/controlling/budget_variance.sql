-- The percentage is rounded by integer division, since DuckDB divides decimals as doubles.
-- uses: monthly_actuals, usable_budget
SELECT periode, centre_cout_id, compte_id, montant_reel, montant_budget, montant_reel - montant_budget AS ecart,
       (((2000 * ecart + sign(ecart) * montant_budget) * 100)::HUGEINT
           // (200 * montant_budget)::HUGEINT)::DECIMAL(28, 0) * 0.1 AS ecart_pct
FROM monthly_actuals FULL JOIN usable_budget USING (periode, centre_cout_id, compte_id)
