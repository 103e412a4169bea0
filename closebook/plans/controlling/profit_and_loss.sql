-- uses: monthly_actuals, budget_in_force
WITH statements AS (
    SELECT centre_cout_id, date_trunc('month', periode)::DATE AS periode,
           coalesce(sum(montant_reel) FILTER (nature = 'produit'), 0) AS produits_reel,
           coalesce(sum(montant_reel) FILTER (nature = 'charge'), 0) AS charges_reel,
           coalesce(sum(montant_budget) FILTER (nature = 'produit'), 0) AS produits_budget,
           coalesce(sum(montant_budget) FILTER (nature = 'charge'), 0) AS charges_budget
    FROM monthly_actuals FULL JOIN budget_in_force USING (periode, centre_cout_id, compte_id) JOIN fin_compte
        USING (compte_id)
    WHERE nature IN ('produit', 'charge')
    GROUP BY 1, 2)
SELECT *, sum(produits_reel - charges_reel) OVER year_to_date AS resultat_reel_cumule,
       sum(produits_budget - charges_budget) OVER year_to_date AS resultat_budget_cumule
FROM statements WINDOW year_to_date AS (PARTITION BY centre_cout_id, year(periode) ORDER BY periode)
