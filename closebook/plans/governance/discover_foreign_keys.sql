WITH typed (table_name, column_name, cell) AS (
    SELECT 'crm_client', * FROM (SELECT [typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR] AS "\0" FROM crm_client)
    UNPIVOT (cell FOR name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'crm_produit', * FROM (SELECT [typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR] AS "\0" FROM crm_produit)
    UNPIVOT (cell FOR name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'crm_vente', * FROM (SELECT [typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR] AS "\0" FROM crm_vente)
    UNPIVOT (cell FOR name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'fin_centre', * FROM (SELECT [typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR] AS "\0" FROM fin_centre)
    UNPIVOT (cell FOR name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'fin_compte', * FROM (SELECT [typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR] AS "\0" FROM fin_compte)
    UNPIVOT (cell FOR name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'fin_version', * FROM (SELECT [typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR] AS "\0" FROM fin_version)
    UNPIVOT (cell FOR name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'fin_budget', * FROM (SELECT [typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR] AS "\0" FROM fin_budget)
    UNPIVOT (cell FOR name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'fin_forecast', * FROM (SELECT [typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR] AS "\0" FROM fin_forecast)
    UNPIVOT (cell FOR name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'erp_ligne', * FROM (SELECT [typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR] AS "\0" FROM erp_ligne)
    UNPIVOT (cell FOR name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'erp_client', * FROM (SELECT [typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR] AS "\0" FROM erp_client)
    UNPIVOT (cell FOR name IN (COLUMNS(*)))),
cells AS (
    SELECT table_name, column_name, cell[1] = 'VARCHAR' AS is_text, cell[2] AS value
    FROM typed WHERE cell[1] IN ('VARCHAR', 'BIGINT', 'INTEGER')),
profiles AS (
    SELECT table_name, column_name, count(value) AS row_count, count(DISTINCT value) = count(*) AS is_key
    FROM cells GROUP BY ALL),
described AS (SELECT * FROM cells JOIN profiles USING (table_name, column_name))
SELECT c.table_name, c.column_name, k.table_name AS ref_table, k.column_name AS ref_column, c.row_count,
       count(*) AS contained_rows, count(*) / c.row_count AS containment,
       count(DISTINCT value) / k.row_count AS coverage,
       row_number() OVER (PARTITION BY c.table_name, c.column_name
                          ORDER BY ref_column <> c.column_name, coverage DESC, ref_table, ref_column)::INT AS position
FROM described c JOIN described k USING (is_text, value)
WHERE k.is_key AND NOT c.is_key
GROUP BY c.table_name, c.column_name, c.row_count, k.table_name, k.column_name, k.row_count
HAVING 100 * count(*) >= 95 * c.row_count
