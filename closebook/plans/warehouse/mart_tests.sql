-- uses: golden_customers, accepted_products, centre_dimension, accepted_accounts, unified_sales
-- uses: allocate_unassigned_revenue, source_to_variance_run
WITH keys (table_name, column_name, nulls, counts) AS (
    SELECT 'dim_date', 'date', 0, [1]
    UNION ALL
    SELECT 'dim_client', 'client_id', count(*) - count(client_id), map_values(histogram(client_id))
    FROM golden_customers
    UNION ALL
    SELECT 'dim_produit', 'produit_id', count(*) - count(produit_id), map_values(histogram(produit_id))
    FROM accepted_products
    UNION ALL
    SELECT 'dim_centre_cout', 'centre_cout_id', count(*) - count(centre_cout_id), map_values(histogram(centre_cout_id))
    FROM centre_dimension
    UNION ALL
    SELECT 'dim_compte', 'compte_id', count(*) - count(compte_id), map_values(histogram(compte_id))
    FROM accepted_accounts
    UNION ALL
    SELECT 'fct_ventes_reel', 'id_ligne', count(*) - count(id_ligne), map_values(histogram(id_ligne)) FROM unified_sales
    UNION ALL
    SELECT 'fct_allocation_couts', 'centre_cout_id', count(*) - count(centre_cout_id),
           map_values(histogram(centre_cout_id))
    FROM allocate_unassigned_revenue),
outcomes (table_name, column_name, test, failures) AS (
    SELECT table_name, column_name, 'not_null', nulls FROM keys
    UNION ALL SELECT table_name, column_name, 'unique', coalesce(len([n FOR n IN counts IF n > 1]), 0) FROM keys
    UNION ALL SELECT 'fct_ventes_reel', 'centre_cout_id', 'not_null', count(*) - count(centre_cout_id)
    FROM unified_sales
    UNION ALL SELECT 'fct_ventes_reel', 'compte_id', 'not_null', count(*) - count(compte_id) FROM unified_sales
    UNION ALL SELECT 'fct_ventes_reel', 'centre_cout_id', 'relationships', count(centre_cout_id)
              FROM unified_sales ANTI JOIN centre_dimension USING (centre_cout_id)
    UNION ALL SELECT 'fct_ventes_reel', 'compte_id', 'relationships', count(compte_id)
              FROM unified_sales ANTI JOIN accepted_accounts USING (compte_id)
    UNION ALL SELECT 'fct_ecarts_reel_budget', 'periode', 'not_null', count(*) - count(periode)
    FROM source_to_variance_run
    UNION ALL SELECT 'fct_allocation_couts', 'cle_repartition', 'not_null', count(*) - count(cle_repartition)
              FROM allocate_unassigned_revenue
    UNION ALL SELECT 'dim_client', 'source', 'accepted_values', count(DISTINCT source)
              FROM golden_customers WHERE source NOT IN ('CRM', 'ERP_LEGACY_ONLY')
    UNION ALL SELECT 'fct_ventes_reel', 'source', 'accepted_values', count(DISTINCT source)
              FROM unified_sales WHERE source NOT IN ('CRM', 'ERP_LEGACY'))
SELECT *, IF(failures = 0, 'pass', 'fail') AS status FROM outcomes
