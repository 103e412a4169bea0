-- Amounts are whole cents here, so that integer division rounds exactly.
WITH totals AS (
    SELECT date_trunc('month', date_vente)::DATE AS periode, compte_id, centre_cout_id,
           (sum(montant_reel) * 100)::HUGEINT AS own
    FROM crm_vente
    WHERE date_vente IS NOT NULL AND compte_id IS NOT NULL AND centre_cout_id IS NOT NULL AND montant_reel IS NOT NULL
    GROUP BY ALL),
shares AS (
    SELECT *, nullif(sum(own) FILTER (centre_cout_id <> 0) OVER same_group, 0) AS base,
           sum(own) FILTER (centre_cout_id = 0) OVER same_group AS pool
    FROM totals WINDOW same_group AS (PARTITION BY periode, compte_id))
SELECT periode, compte_id, centre_cout_id, own::DECIMAL(28, 0) * 0.01 AS ca_propre,
       ((20000 * own + sign(own) * abs(base)) // (2 * base))::DECIMAL(28, 0) * 0.0001 AS cle_repartition,
       ((2 * pool * own + sign(pool * own) * abs(base)) // (2 * base))::DECIMAL(28, 0) * 0.01 AS montant_alloue
FROM shares WHERE centre_cout_id <> 0
