-- uses: budget_variance
SELECT strftime(periode, '%Y-%m') AS mois, * FROM budget_variance WHERE last_day(periode) + 1 + 730 > DATE '2027-06-15'
