-- uses: source_to_variance_run, centre_dimension, accepted_accounts
WITH published AS (SELECT * FROM source_to_variance_run WHERE periode >= DATE '2024-09-01'),
series AS (
    SELECT max(periode) AS last_month FROM published WHERE montant_reel IS NOT NULL
    GROUP BY centre_cout_id, compte_id HAVING count(DISTINCT periode) >= 6),
delivered (delivery, periode, ecart) AS (
    SELECT 'close', periode, ecart FROM source_to_variance_run WHERE ecart IS NOT NULL
    UNION ALL
    SELECT 'alerts', periode, ecart
    FROM source_to_variance_run SEMI JOIN centre_dimension USING (centre_cout_id)
         SEMI JOIN accepted_accounts USING (compte_id)
    WHERE abs(ecart_pct) > 20
    UNION ALL
    SELECT 'published', periode, ecart FROM published
    UNION ALL
    SELECT 'forecast', (last_month + to_months(unnest([1, 2, 3])))::DATE, NULL FROM series)
SELECT delivery, strftime(periode, '%Y-%m') AS mois, count(*) AS row_count, sum(ecart)::DECIMAL(28, 2) AS ecart_total
FROM delivered GROUP BY ALL
