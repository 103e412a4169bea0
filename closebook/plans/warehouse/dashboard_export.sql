-- uses: unified_sales, centre_dimension, accepted_budget, accepted_forecast, source_to_variance_run
-- uses: accepted_sales, erp_migration, stage_events
SELECT sum(montant_reel) AS ca_total, count(DISTINCT client_id) AS clients_actifs,
       (FROM centre_dimension SELECT count(*)) AS nb_centres,
       (FROM accepted_budget SELECT sum(montant_budget)) AS budget_total,
       (FROM accepted_forecast SELECT sum(montant_forecast)) AS forecast_total,
       (FROM source_to_variance_run SELECT sum(ecart)) AS ecart_total,
       (FROM accepted_sales SELECT count(*)) AS crm_lignes,
       (FROM erp_migration SELECT count(client_id) WHERE ligne_valide) AS erp_valides,
       (FROM stage_events SELECT count(*)) AS logs_events,
       (FROM accepted_budget SELECT count(*)) AS budget_lignes,
       (FROM accepted_forecast SELECT count(*)) AS forecast_lignes
FROM unified_sales
