-- uses: usable_budget
SELECT periode, centre_cout_id, compte_id, version_id, approved AS date_validation, budget_id, montant_budget
FROM usable_budget JOIN (
    SELECT version_id, TRY_CAST(date_validation AS DATE) AS approved FROM fin_version
    WHERE date_validation SIMILAR TO '[0-9]{4}-[0-9]{2}-[0-9]{2}' AND date_validation >= '0001') USING (version_id)
WHERE approved IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY periode, centre_cout_id, compte_id
    ORDER BY approved DESC, version_id DESC, budget_id DESC, montant_budget DESC) = 1
