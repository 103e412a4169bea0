-- uses: accepted_budget, accepted_forecast
SELECT 'budget' AS scenario, budget_id AS plan_id, periode, NULL::DATE AS date_revision,
       centre_cout_id, compte_id, version_id, montant_budget::DECIMAL(18, 2) AS montant
FROM accepted_budget
UNION ALL
SELECT 'forecast', forecast_id, periode_cible, date_revision, centre_cout_id, compte_id, NULL, montant_forecast
FROM accepted_forecast
