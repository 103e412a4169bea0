-- uses: governed_variance_views
SELECT profile, count(periode) AS lignes_visibles, profile IN ('audit-viewer', 'rh-viewer') AS refused,
       sum(montant_reel) AS montant_visible
FROM (SELECT unnest(['finance-viewer', 'direction-viewer', 'pdg-viewer', 'audit-viewer', 'rh-viewer']) AS profile)
LEFT JOIN governed_variance_views USING (profile)
GROUP BY profile
