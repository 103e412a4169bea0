-- Per column and value: the count, share and cumulated share in either half.
-- uses: halved_sales
WITH counts AS (
    SELECT column_name, x::DOUBLE AS x, count(*) FILTER (older) AS b, count(*) FILTER (NOT older) AS c
    FROM (
        SELECT older, unnest(['montant_reel', 'quantite', 'centre_cout_id', 'compte_id', 'produit_id', 'source'])
               AS column_name,
               unnest([montant_reel, quantite, centre_cout_id, compte_id, produit_id, 0]::DECIMAL(38, 2)[]) AS x
        FROM halved_sales) cells
    GROUP BY column_name, cells.x)
SELECT *, (sum(b) OVER whole)::BIGINT AS baseline_rows, (sum(c) OVER whole)::BIGINT AS current_rows,
       b / baseline_rows AS p, c / current_rows AS q, sum(b * x) OVER whole / baseline_rows AS mean,
       abs(sum(b) OVER rising / baseline_rows - sum(c) OVER rising / current_rows) AS gap,
       coalesce(lead(x) OVER rising - x, 0) AS width
FROM counts
WINDOW whole AS (PARTITION BY column_name), rising AS (PARTITION BY column_name ORDER BY x)
QUALIFY baseline_rows > 0
