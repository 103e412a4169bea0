-- uses: labelled_variance
SELECT *, concat('Dépassement budgétaire — ', centre, ' / ', compte, ' (', periode, ') : réel ', montant_reel,
                 '€ vs budget ', montant_budget, '€, écart ', ecart_pct, '%') AS message
FROM labelled_variance WHERE ecart_pct NOT BETWEEN -20 AND 20
