-- uses: labelled_variance
SELECT row_number() OVER (ORDER BY abs(ecart) DESC, periode, centre_cout_id, compte_id, montant_budget)::INT
       AS position,
       strftime(periode, '%Y-%m') AS mois, * EXCLUDE (periode)
FROM labelled_variance QUALIFY position <= 10
