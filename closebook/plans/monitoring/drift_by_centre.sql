-- The exact statistic that the sketches estimate.
-- uses: halved_sales
SELECT centre_cout_id, count(*) FILTER (older) AS baseline_rows, count(*) FILTER (NOT older) AS current_rows,
       max(gap) AS statistic
FROM (
    SELECT *, abs(count(*) FILTER (older) OVER rising / count(*) FILTER (older) OVER whole
                  - count(*) FILTER (NOT older) OVER rising / count(*) FILTER (NOT older) OVER whole) AS gap
    FROM halved_sales
    WINDOW whole AS (PARTITION BY centre_cout_id), rising AS (PARTITION BY centre_cout_id ORDER BY montant_reel))
GROUP BY 1 HAVING baseline_rows > 0 AND current_rows > 0
