-- Accepted sales, with whether they fall in the older half.
-- uses: accepted_sales
SELECT *, row_number() OVER (ORDER BY date_vente, vente_id) <= count(*) OVER () // 2 AS older FROM accepted_sales
