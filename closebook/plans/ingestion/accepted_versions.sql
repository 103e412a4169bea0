-- Budget versions that meet their contract.
SELECT * FROM fin_version
WHERE version_id >= 1 AND libelle <> '' AND date_validation SIMILAR TO '[0-9]{4}-[0-9]{2}-[0-9]{2}'
