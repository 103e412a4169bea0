-- uses: accepted_sales
WITH days AS (
    SELECT date_vente AS jour, lag(date_vente) OVER (ORDER BY date_vente) AS baseline_jour
    FROM accepted_sales GROUP BY date_vente QUALIFY baseline_jour IS NOT NULL),
cells AS (
    SELECT date_vente, unnest(['montant_reel', 'quantite', 'centre_cout_id', 'produit_id']) AS column_name,
           unnest([montant_reel, quantite, centre_cout_id, produit_id]::DECIMAL(38, 2)[]) AS x
    FROM accepted_sales),
counts AS (
    SELECT jour, column_name, baseline_jour, x,
           count(*) FILTER (date_vente = baseline_jour) AS b, count(*) FILTER (date_vente = jour) AS c
    FROM (SELECT *, unnest([jour, baseline_jour]) AS date_vente FROM days) JOIN cells USING (date_vente)
    GROUP BY ALL),
shares AS (
    SELECT *, b / sum(b) OVER whole AS p, c / sum(c) OVER whole AS q,
           sum(b * x::DOUBLE) OVER whole / sum(b) OVER whole AS mean,
           abs(sum(b) OVER rising / sum(b) OVER whole - sum(c) OVER rising / sum(c) OVER whole)
               * coalesce(lead(x) OVER rising - x, 0) AS area
    FROM counts WINDOW whole AS (PARTITION BY jour, column_name), rising AS (PARTITION BY jour, column_name ORDER BY x))
SELECT jour, column_name, baseline_jour,
       IF(column_name IN ('montant_reel', 'quantite'),
          sum(area) / greatest(sqrt(sum(p * (x - mean) ^ 2)), 0.001),
          sqrt(greatest(0, sum(p * ln(nullif(2 * p / (p + q), 0))) + sum(q * ln(nullif(2 * q / (p + q), 0)))) / 2)
       ) AS distance,
       round(distance, 9) >= 0.1 AS drifted
FROM shares GROUP BY 1, 2, 3
