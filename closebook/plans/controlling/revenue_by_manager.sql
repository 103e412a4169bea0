-- uses: revenue_by_centre
SELECT responsable, centre, ca, sum(ca) OVER (PARTITION BY responsable) AS ca_responsable
FROM revenue_by_centre WHERE responsable IS NOT NULL
