-- Amounts are whole cents here, so that integer division rounds exactly.
-- uses: unified_sales, centre_dimension
WITH totals AS (SELECT centre_cout_id, (sum(montant_reel) * 100)::HUGEINT AS own FROM unified_sales GROUP BY 1),
shares AS (
    SELECT *, nullif(sum(own) OVER (), 0) AS base, (SELECT own FROM totals WHERE centre_cout_id = 0) AS pool
    FROM totals WHERE centre_cout_id <> 0)
SELECT centre_cout_id, libelle AS centre, own::DECIMAL(28, 0) * 0.01 AS ca_propre,
       ((20000 * own + sign(own) * abs(base)) // (2 * base))::DECIMAL(28, 0) * 0.0001 AS cle_repartition,
       ((2 * pool * own + sign(pool * own) * abs(base)) // (2 * base))::DECIMAL(28, 0) * 0.01 AS montant_alloue
FROM shares LEFT JOIN centre_dimension USING (centre_cout_id)
