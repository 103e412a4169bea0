-- Amounts are whole cents here, so that integer division rounds exactly.
-- uses: accepted_sales
WITH monthly AS (
    SELECT date_trunc('month', date_vente)::DATE AS periode, produit_id,
           (100 * sum(montant_reel))::HUGEINT AS cents, sum(quantite) AS units
    FROM accepted_sales GROUP BY ALL),
families AS (
    SELECT periode, coalesce(famille, 'Inconnu') AS famille,
           coalesce(sum(old.cents), 0) AS was, coalesce(sum(new.cents), 0) AS now,
           sum(IF(old.cents IS NULL, new.cents, 0)) AS gained, sum(IF(new.cents IS NULL, -old.cents, 0)) AS lost,
           coalesce(sum(new.cents - (2 * new.units * old.cents + old.units) // (2 * old.units)), 0) AS price,
           sum(new.units - old.units) AS more_units, sum(IF(new.units IS NULL, NULL, old.units)) AS old_units
    FROM monthly new
    FULL JOIN (SELECT * REPLACE ((periode + INTERVAL 1 YEAR)::DATE AS periode) FROM monthly) old
        USING (periode, produit_id)
    LEFT JOIN crm_produit USING (produit_id)
    GROUP BY 1, 2),
effects AS (
    SELECT *, coalesce((2 * more_units * (was + lost) + sign(more_units) * old_units) // (2 * old_units), 0) AS volume
    FROM families)
SELECT periode, famille, was::DECIMAL(28, 0) * 0.01 AS ca_before, now::DECIMAL(28, 0) * 0.01 AS ca,
       gained::DECIMAL(28, 0) * 0.01 AS new_effect, lost::DECIMAL(28, 0) * 0.01 AS lost_effect,
       price::DECIMAL(28, 0) * 0.01 AS price_effect, volume::DECIMAL(28, 0) * 0.01 AS volume_effect,
       (now - was - gained - lost - price - volume)::DECIMAL(28, 0) * 0.01 AS mix_effect
FROM effects
WHERE periode BETWEEN (SELECT min(periode) + INTERVAL 1 YEAR FROM monthly) AND (SELECT max(periode) FROM monthly)
