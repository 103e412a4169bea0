-- Each centre and account's mean budget line, rounded to whole cents.
-- uses: usable_budget
SELECT centre_cout_id, compte_id, ((200 * sum(montant_budget))::HUGEINT + count(*)) // (2 * count(*)) AS cents
FROM usable_budget GROUP BY ALL
