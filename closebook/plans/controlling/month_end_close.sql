-- uses: budget_variance
SELECT * FROM budget_variance WHERE ecart IS NOT NULL
