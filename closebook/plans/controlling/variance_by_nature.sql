-- uses: budget_variance
SELECT nature, count(*) AS nb_lignes, sum(montant_reel) AS reel, sum(montant_budget) AS budget
FROM budget_variance JOIN fin_compte USING (compte_id) GROUP BY nature
