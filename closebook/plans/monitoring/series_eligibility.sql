-- uses: monthly_actuals
SELECT centre_cout_id, compte_id, count(*)::INT AS point_count, min(periode) AS first_periode,
       max(periode) AS last_periode,
       (date_diff('month', first_periode, last_periode) + 1 - point_count)::INT AS missing_months,
       last(montant_reel ORDER BY periode) AS last_montant, point_count >= 6 AS eligible
FROM monthly_actuals GROUP BY 1, 2
