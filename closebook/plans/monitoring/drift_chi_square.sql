-- The tail is one minus the power series of the lower incomplete gamma function.
-- uses: value_shares
WITH tested AS (
    SELECT column_name, count(*) FILTER (b > 0) AS categories, count(*) FILTER (b = 0) AS new_categories,
           sum((c - p * current_rows) ^ 2 / (p * current_rows)) FILTER (b > 0) AS statistic
    FROM value_shares WHERE column_name IN ('centre_cout_id', 'compte_id', 'produit_id') GROUP BY 1),
halved AS (SELECT *, (categories - 1) / 2 AS a, nullif(statistic, 0) / 2 AS x FROM tested),
tails AS (
    SELECT *, CASE WHEN new_categories > 0 THEN 0 WHEN categories = 1 OR x IS NULL THEN 1
                   ELSE 1 - list_sum([exp((a + n) * ln(x) - x - lgamma(a + n + 1)) FOR n IN range(2 * x::BIGINT + 200)])
              END AS tail
    FROM halved)
SELECT * EXCLUDE (a, x, tail), IF(tail < 1e-9, 0, tail) AS p_value, tail < 0.05 AS drifted FROM tails
