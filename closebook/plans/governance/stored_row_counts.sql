-- The storage report, but for the file sizes.
SELECT 'crm_vente' AS table_name, count(*) AS row_count, 'date_vente' AS partitioned_by,
       count(DISTINCT last_day(date_vente)) AS partition_count, 730 AS retention_days
FROM crm_vente WHERE date_vente >= DATE '2025-06-01'
UNION ALL SELECT 'fin_budget', count(*), NULL, NULL, NULL FROM fin_budget
UNION ALL SELECT 'fin_forecast', count(*), NULL, NULL, NULL FROM fin_forecast
