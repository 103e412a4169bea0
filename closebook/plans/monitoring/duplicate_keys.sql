WITH keyed (check_name, key_value, content) AS (
    SELECT 'budget_id', budget_id::VARCHAR, to_json(b) FROM fin_budget b
    UNION ALL
    SELECT 'budget_grain', periode || '|' || centre_cout_id || '|' || compte_id || '|' || version_id, to_json(b)
    FROM fin_budget b
    UNION ALL
    SELECT 'forecast_id', forecast_id::VARCHAR, to_json(f) FROM fin_forecast f
    UNION ALL
    SELECT 'forecast_grain', periode_cible || '|' || date_revision || '|' || centre_cout_id || '|' || compte_id,
           to_json(f)
    FROM fin_forecast f
    UNION ALL
    SELECT 'erp_document', cdsoc || '|' || numpce, to_json(e) FROM erp_ligne e)
SELECT check_name, key_value, count(*) AS row_count, count(DISTINCT content) AS distinct_rows
FROM keyed WHERE key_value IS NOT NULL GROUP BY ALL HAVING count(*) > 1
