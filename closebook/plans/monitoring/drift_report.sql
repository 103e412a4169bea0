-- uses: value_shares
WITH measured AS (
    SELECT column_name, IF(column_name IN ('montant_reel', 'quantite'), 'wasserstein', 'jensen_shannon') AS method,
           IF(method = 'wasserstein',
              sum(gap * width) / greatest(sqrt(sum(p * (x - mean) ^ 2)), 0.001),
              sqrt(greatest(0, sum(p * ln(nullif(2 * p / (p + q), 0))) + sum(q * ln(nullif(2 * q / (p + q), 0)))) / 2)
           ) AS distance,
           baseline_rows, current_rows
    FROM value_shares WHERE column_name <> 'compte_id' GROUP BY column_name, baseline_rows, current_rows)
SELECT column_name, method, distance, 0.1::DOUBLE AS threshold, distance >= 0.1 AS drifted,
       count(*) FILTER (distance >= 0.1) OVER () >= 2.5 AS dataset_drifted, baseline_rows, current_rows
FROM measured
