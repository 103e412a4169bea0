-- uses: mean_budget_cents
SELECT periode, centre_cout_id, compte_id, year(periode) - 2024 AS version_id,
       ((2 * cents * (150 + 10 * (month(periode) % 4) - 15) + 150) // 300)::DECIMAL(16, 0) * 0.01 AS montant_budget
FROM (SELECT *, unnest(range(DATE '2025-01-01', DATE '2027-01-01', INTERVAL 1 MONTH))::DATE AS periode
    FROM mean_budget_cents)
