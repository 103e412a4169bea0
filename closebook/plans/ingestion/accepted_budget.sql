-- Budget lines that meet their contract; an impossible period is null.
SELECT * REPLACE (IF(periode >= '0001', TRY_CAST(periode AS DATE), NULL) AS periode)
FROM fin_budget
WHERE budget_id > 0 AND centre_cout_id > 0 AND compte_id > 0 AND version_id > 0 AND montant_budget > 0
  AND fin_budget.periode SIMILAR TO '[0-9]{4}-[0-9]{2}-[0-9]{2}'
