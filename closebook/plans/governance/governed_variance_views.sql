-- uses: budget_variance
SELECT unnest(['finance-viewer', 'direction-viewer', 'pdg-viewer']) AS profile, * FROM budget_variance
UNION ALL
SELECT 'audit-viewer', periode, centre_cout_id, compte_id, NULL, NULL, NULL, ecart_pct
FROM budget_variance WHERE year(periode) = 2026
