-- uses: accepted_customers, accepted_products, accepted_sales, accepted_centres, accepted_accounts
-- uses: accepted_budget, accepted_forecast, erp_migration
WITH legacy AS (SELECT * FROM erp_migration WHERE ligne_valide AND client_id IS NOT NULL),
keys (table_name, column_name, nulls, counts) AS (
    SELECT 'crm_client', 'client_id', count(*) - count(client_id), map_values(histogram(client_id))
    FROM accepted_customers
    UNION ALL
    SELECT 'crm_produit', 'produit_id', count(*) - count(produit_id), map_values(histogram(produit_id))
    FROM accepted_products
    UNION ALL
    SELECT 'crm_vente', 'vente_id', count(*) - count(vente_id), map_values(histogram(vente_id)) FROM accepted_sales
    UNION ALL
    SELECT 'fin_centre', 'centre_cout_id', count(*) - count(centre_cout_id), map_values(histogram(centre_cout_id))
    FROM accepted_centres
    UNION ALL
    SELECT 'fin_compte', 'compte_id', count(*) - count(compte_id), map_values(histogram(compte_id))
    FROM accepted_accounts
    UNION ALL
    SELECT 'fin_budget', 'budget_id', count(*) - count(budget_id), map_values(histogram(budget_id)) FROM accepted_budget
    UNION ALL
    SELECT 'fin_forecast', 'forecast_id', count(*) - count(forecast_id), map_values(histogram(forecast_id))
    FROM accepted_forecast
    UNION ALL
    SELECT 'erp_ligne', 'numpce', count(*) - count(numpce), map_values(histogram(numpce)) FROM legacy),
outcomes (table_name, column_name, test, failures) AS (
    SELECT table_name, column_name, 'not_null', nulls FROM keys
    UNION ALL SELECT table_name, column_name, 'unique', coalesce(len([n FOR n IN counts IF n > 1]), 0) FROM keys
    UNION ALL SELECT 'crm_vente', 'client_id', 'not_null', count(*) - count(client_id) FROM accepted_sales
    UNION ALL SELECT 'crm_vente', 'produit_id', 'not_null', count(*) - count(produit_id) FROM accepted_sales
    UNION ALL SELECT 'crm_client', 'segment', 'accepted_values', count(DISTINCT segment)
              FROM accepted_customers WHERE segment NOT IN ('Grand compte', 'PME', 'Particulier', 'Revendeur')
    UNION ALL SELECT 'fin_compte', 'nature', 'accepted_values', count(DISTINCT nature)
              FROM accepted_accounts WHERE nature NOT IN ('charge', 'produit')
    UNION ALL SELECT 'crm_vente', 'client_id', 'relationships', count(*)
              FROM accepted_sales ANTI JOIN accepted_customers USING (client_id)
    UNION ALL SELECT 'erp_ligne', 'client_id', 'relationships', count(*)
              FROM legacy ANTI JOIN accepted_customers USING (client_id)
    UNION ALL SELECT 'crm_vente', 'produit_id', 'relationships', count(*)
              FROM accepted_sales ANTI JOIN accepted_products USING (produit_id)
    UNION ALL SELECT 'fin_budget', 'centre_cout_id', 'relationships', count(*)
              FROM accepted_budget ANTI JOIN accepted_centres USING (centre_cout_id)
    UNION ALL SELECT 'fin_budget', 'compte_id', 'relationships', count(*)
              FROM accepted_budget ANTI JOIN accepted_accounts USING (compte_id))
SELECT *, IF(failures = 0, 'pass', 'fail') AS status FROM outcomes
