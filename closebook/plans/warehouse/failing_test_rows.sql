-- The rows behind the failed tests, without the records themselves. The calendar can't fail and is left out.
-- uses: accepted_customers, accepted_products, accepted_sales, accepted_centres, accepted_accounts
-- uses: accepted_budget, accepted_forecast, erp_migration, golden_customers, centre_dimension, unified_sales
-- uses: allocate_unassigned_revenue, source_to_variance_run
WITH legacy AS (SELECT * FROM erp_migration WHERE ligne_valide AND client_id IS NOT NULL),
keys (table_name, column_name, id) AS (
    SELECT 'crm_client', 'client_id', client_id::VARCHAR FROM accepted_customers
    UNION ALL SELECT 'crm_produit', 'produit_id', produit_id FROM accepted_products
    UNION ALL SELECT 'crm_vente', 'vente_id', vente_id FROM accepted_sales
    UNION ALL SELECT 'fin_centre', 'centre_cout_id', centre_cout_id FROM accepted_centres
    UNION ALL SELECT 'fin_compte', 'compte_id', compte_id FROM accepted_accounts
    UNION ALL SELECT 'fin_budget', 'budget_id', budget_id FROM accepted_budget
    UNION ALL SELECT 'fin_forecast', 'forecast_id', forecast_id FROM accepted_forecast
    UNION ALL SELECT 'erp_ligne', 'numpce', numpce FROM legacy
    UNION ALL SELECT 'dim_client', 'client_id', client_id FROM golden_customers
    UNION ALL SELECT 'dim_produit', 'produit_id', produit_id FROM accepted_products
    UNION ALL SELECT 'dim_centre_cout', 'centre_cout_id', centre_cout_id FROM centre_dimension
    UNION ALL SELECT 'dim_compte', 'compte_id', compte_id FROM accepted_accounts
    UNION ALL SELECT 'fct_ventes_reel', 'id_ligne', id_ligne FROM unified_sales
    UNION ALL SELECT 'fct_allocation_couts', 'centre_cout_id', centre_cout_id FROM allocate_unassigned_revenue),
links (table_name, column_name, id, value, parent, is_required) AS (
    SELECT 'crm_vente', 'client_id', vente_id::VARCHAR, client_id::VARCHAR, 'crm_client', true FROM accepted_sales
    UNION ALL SELECT 'crm_vente', 'produit_id', vente_id, produit_id, 'crm_produit', true FROM accepted_sales
    UNION ALL SELECT 'erp_ligne', 'client_id', numpce, client_id, 'crm_client', false FROM legacy
    UNION ALL SELECT 'fin_budget', 'centre_cout_id', budget_id, centre_cout_id, 'fin_centre', false FROM accepted_budget
    UNION ALL SELECT 'fin_budget', 'compte_id', budget_id, compte_id, 'fin_compte', false FROM accepted_budget
    UNION ALL
    SELECT 'fct_ventes_reel', 'centre_cout_id', id_ligne, centre_cout_id, 'dim_centre_cout', true FROM unified_sales
    UNION ALL SELECT 'fct_ventes_reel', 'compte_id', id_ligne, compte_id, 'dim_compte', true FROM unified_sales),
failed (table_name, column_name, test, row_id, failed_value) AS (
    SELECT table_name, column_name, IF(id IS NULL, 'not_null', 'unique'), id, id
    FROM keys QUALIFY id IS NULL OR count(*) OVER (PARTITION BY table_name, id) > 1
    UNION ALL
    SELECT table_name, column_name, IF(value IS NULL, 'not_null', 'relationships'), id, value
    FROM links ANTI JOIN keys ON parent = keys.table_name AND value = keys.id WHERE is_required OR value IS NOT NULL
    UNION ALL SELECT 'crm_client', 'segment', 'accepted_values', client_id, segment
              FROM accepted_customers WHERE segment NOT IN ('Grand compte', 'PME', 'Particulier', 'Revendeur')
    UNION ALL SELECT 'fin_compte', 'nature', 'accepted_values', compte_id, nature
              FROM accepted_accounts WHERE nature NOT IN ('charge', 'produit')
    UNION ALL SELECT 'dim_client', 'source', 'accepted_values', client_id, source
              FROM golden_customers WHERE source NOT IN ('CRM', 'ERP_LEGACY_ONLY')
    UNION ALL SELECT 'fct_ventes_reel', 'source', 'accepted_values', id_ligne, source
              FROM unified_sales WHERE source NOT IN ('CRM', 'ERP_LEGACY')
    UNION ALL SELECT 'fct_ecarts_reel_budget', 'periode', 'not_null', centre_cout_id || '|' || compte_id, NULL
              FROM source_to_variance_run WHERE periode IS NULL
    UNION ALL SELECT 'fct_allocation_couts', 'cle_repartition', 'not_null', centre_cout_id, NULL
              FROM allocate_unassigned_revenue WHERE cle_repartition IS NULL)
SELECT IF(table_name[:3] IN ('dim', 'fct'), 'mart', 'staging') AS layer, * FROM failed
