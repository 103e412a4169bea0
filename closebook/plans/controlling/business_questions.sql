-- uses: budget_variance
SELECT (SELECT libelle FROM fin_centre WHERE centre_cout_id = 1) AS libelle_centre_1,
       (SELECT count(*) + 1 FROM fin_centre) AS nb_centres,
       sum(montant_reel) AS total_reel, sum(montant_budget) AS total_budget,
       count(*) AS nb_lignes, count(DISTINCT compte_id) AS nb_comptes,
       min(periode) AS premiere_periode, max(periode) AS derniere_periode, avg(ecart_pct)::DOUBLE AS ecart_moyen_pct,
       (SELECT libelle FROM budget_variance JOIN fin_centre USING (centre_cout_id)
        WHERE libelle IS NOT NULL AND ecart IS NOT NULL
        GROUP BY libelle ORDER BY sum(ecart) DESC, libelle LIMIT 1) AS top_centre
FROM budget_variance
