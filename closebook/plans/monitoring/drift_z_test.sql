-- The tail is one minus the power series of the error function.
-- uses: halved_sales
WITH flags AS (
    SELECT older, unnest(['multi_unit', 'large_amount', 'weekend']) AS column_name,
           unnest([quantite > 1, montant_reel > 1000, isodow(date_vente) >= 6])::INT AS flag
    FROM halved_sales),
tested AS (
    SELECT column_name, avg(flag) FILTER (older) AS baseline_share, avg(flag) FILTER (NOT older) AS current_share,
           coalesce((current_share - baseline_share) / nullif(sqrt(
               avg(flag) * (1 - avg(flag)) * (1 / count(*) FILTER (older) + 1 / count(*) FILTER (NOT older))), 0), 0)
                   AS z
    FROM flags GROUP BY 1 HAVING count(*) >= 2),
tails AS (
    SELECT *, CASE WHEN z = 0 THEN 1 WHEN abs(z) > 7 THEN 0
                   ELSE 1 - list_sum([exp((n + 0.5) * ln(z * z / 2) - z * z / 2 - lgamma(n + 1.5)) FOR n IN range(200)])
              END AS tail
    FROM tested)
SELECT * EXCLUDE (tail), IF(tail < 1e-9, 0, tail) AS p_value, tail < 0.05 AS drifted FROM tails
