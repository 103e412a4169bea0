-- Accepted and rejected rows per flow, and in total.
-- uses: accepted_customers, accepted_products, accepted_sales, stage_events, accepted_centres
-- uses: accepted_accounts, accepted_versions, accepted_budget, accepted_forecast, checked_legacy_lines
WITH flows (flow, delivered, accepted) AS (
    SELECT 'crm/dim_client', count(*), (SELECT count(*) FROM accepted_customers) FROM crm_client
    UNION ALL SELECT 'crm/dim_produit', count(*), (SELECT count(*) FROM accepted_products) FROM crm_produit
    UNION ALL SELECT 'crm/fact_ventes_reel', count(*), (SELECT count(*) FROM accepted_sales) FROM crm_vente
    UNION ALL SELECT 'logs/app_events', count(*), (SELECT count(*) FROM stage_events) FROM app_log
    UNION ALL SELECT 'finance/dim_centre_cout', count(*), (SELECT count(*) FROM accepted_centres) FROM fin_centre
    UNION ALL SELECT 'finance/dim_compte', count(*), (SELECT count(*) FROM accepted_accounts) FROM fin_compte
    UNION ALL SELECT 'finance/dim_version_budget', count(*), (SELECT count(*) FROM accepted_versions) FROM fin_version
    UNION ALL SELECT 'finance/fact_budget', count(*), (SELECT count(*) FROM accepted_budget) FROM fin_budget
    UNION ALL SELECT 'finance/fact_forecast', count(*), (SELECT count(*) FROM accepted_forecast) FROM fin_forecast
    UNION ALL SELECT 'erp_legacy/vente_ligne_brute', count(*), count(*) FILTER (accepted) FROM checked_legacy_lines)
SELECT coalesce(flow, 'total') AS flow, sum(accepted)::BIGINT AS accepted, sum(delivered - accepted)::BIGINT AS rejected
FROM flows GROUP BY ROLLUP (flow)
