-- uses: mean_budget_cents
SELECT (date_revision + to_months(unnest([1, 2, 3, 4, 5, 6])))::DATE AS periode_cible, date_revision,
       centre_cout_id, compte_id, cents::DECIMAL(16, 0) * 0.01 AS montant_forecast
FROM (SELECT *, make_date(2026, unnest([6, 7, 8]), 1) AS date_revision FROM mean_budget_cents)
