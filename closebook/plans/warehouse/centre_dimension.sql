-- uses: accepted_centres
SELECT * REPLACE ('Salarie_' || sha256('test-salt' || responsable)[1:10] AS responsable) FROM accepted_centres
UNION ALL SELECT 0, 'CC000', 'Non affecté', NULL, NULL
