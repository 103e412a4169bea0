-- uses: parsed_legacy_lines
WITH top_accounts AS (
    SELECT cdsoc, cdcpt AS top_account FROM erp_ligne WHERE cdcpt IS NOT NULL GROUP BY cdsoc, cdcpt
    QUALIFY row_number() OVER (PARTITION BY cdsoc ORDER BY count(*) DESC, cdcpt) = 1)
SELECT cdsoc, count(*) AS line_count, count(DISTINCT cdcli) AS customer_codes,
       count(*) FILTER (cdcc IS NULL OR centre_libelle = 'Non affecté') / count(*) AS blank_centre_share,
       1 - count(date_piece) FILTER (dtpce LIKE '__/__/____') / count(*) AS broken_date_share,
       count(*) FILTER (cdcli SIMILAR TO '[0-9]{5}') / count(*) AS numeric_code_share,
       count(*) FILTER (cdcli SIMILAR TO 'CLI[0-9]+') / count(*) AS prefixed_code_share,
       count(*) FILTER (flgano IS NULL OR flgano = '') / count(*) AS blank_flag_share,
       top_account, count(*) FILTER (cdcpt = top_account) / count(*) AS top_account_share
FROM parsed_legacy_lines LEFT JOIN top_accounts USING (cdsoc)
GROUP BY cdsoc, top_account
