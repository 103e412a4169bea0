-- Accepted budget lines whose period exists.
-- uses: accepted_budget
SELECT * REPLACE (montant_budget::DECIMAL(18, 2) AS montant_budget) FROM accepted_budget WHERE periode IS NOT NULL
