-- uses: golden_customers, centre_dimension, accepted_products, accepted_accounts, accepted_versions
-- uses: accepted_budget, accepted_forecast, unified_sales, source_to_variance_run, allocate_unassigned_revenue
SELECT 'dim_date' AS mart, DATE '2028-01-01' - DATE '2023-01-01' AS row_count, NULL::DECIMAL(28, 2) AS total
UNION ALL SELECT 'dim_client', count(*), NULL FROM golden_customers
UNION ALL SELECT 'dim_centre_cout', count(*), NULL FROM centre_dimension
UNION ALL SELECT 'dim_produit', count(*), NULL FROM accepted_products
UNION ALL SELECT 'dim_compte', count(*), NULL FROM accepted_accounts
UNION ALL SELECT 'dim_version_budget', count(*), NULL FROM accepted_versions
UNION ALL SELECT 'fct_budget', count(*), sum(montant_budget) FROM accepted_budget
UNION ALL SELECT 'fct_forecast', count(*), sum(montant_forecast) FROM accepted_forecast
UNION ALL SELECT 'fct_ventes_reel', count(*), sum(montant_reel) FROM unified_sales
UNION ALL SELECT 'fct_ecarts_reel_budget', count(*), sum(ecart) FROM source_to_variance_run
UNION ALL SELECT 'fct_allocation_couts', count(*), sum(montant_alloue) FROM allocate_unassigned_revenue
