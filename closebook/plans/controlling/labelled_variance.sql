-- Variances with both sides, under the labels of their centre and account.
-- uses: budget_variance
SELECT periode, centre_cout_id, compte_id, fin_centre.libelle AS centre, fin_compte.libelle AS compte,
       montant_reel, montant_budget, ecart, ecart_pct
FROM budget_variance JOIN fin_centre USING (centre_cout_id) JOIN fin_compte USING (compte_id)
WHERE ecart IS NOT NULL
