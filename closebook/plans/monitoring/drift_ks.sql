-- uses: value_shares
WITH tested AS (
    SELECT column_name, baseline_rows, current_rows, max(gap) AS statistic,
           max(gap) ^ 2 * baseline_rows * current_rows / (baseline_rows + current_rows) AS squared
    FROM value_shares WHERE column_name IN ('montant_reel', 'quantite') GROUP BY 1, 2, 3),
tails AS (
    SELECT *, IF(squared = 0, 1, 2 * list_sum([(-1) ^ (k - 1) * exp(-2 * k * k * squared) FOR k IN range(1, 5000)]))
           AS tail
    FROM tested)
SELECT * EXCLUDE (squared, tail), IF(tail < 1e-9, 0, tail) AS p_value, tail < 0.05 AS drifted FROM tails
