-- The exact counts that the sketches estimate.
-- uses: accepted_sales
SELECT compte_id, span, count(*) AS sale_count, count(DISTINCT client_id) AS clients_actifs
FROM (SELECT *, unnest([strftime(date_vente, '%Y-%m'), strftime(date_vente, '%Y'), 'all']) AS span FROM accepted_sales)
GROUP BY ALL
