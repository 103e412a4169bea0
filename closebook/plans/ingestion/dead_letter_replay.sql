-- uses: parsed_legacy_lines
WITH rejects AS MATERIALIZED (SELECT row_number() OVER () AS line, * FROM parsed_legacy_lines WHERE NOT accepted),
versions AS (
    SELECT false AS rewritten, * FROM rejects
    UNION ALL
    SELECT true, * REPLACE (
        IF(date_piece IS NULL, dtpce, printf('%02d/%02d/%04d', day(date_piece), month(date_piece), year(date_piece)))
            AS dtpce,
        IF(montant_ht IS NULL, mtht, regexp_extract(mtht, '-?[0-9]+') || ',' || right(montant_ht::TEXT, 2)) AS mtht,
        IF(montant_tva IS NULL, mttva, regexp_extract(mttva, '-?[0-9]+') || ',' || right(montant_tva::TEXT, 2))
            AS mttva,
        IF(montant_ttc IS NULL, mtttc, regexp_extract(mtttc, '-?[0-9]+') || ',' || right(montant_ttc::TEXT, 2))
            AS mtttc)
    FROM rejects),
rules (field, rule, shape) AS (
    VALUES ('cdsoc', 'pattern', '[0-9]{4}'), ('numpce', 'pattern', 'V[0-9]{6}'),
           ('cdcli', 'pattern', '[0-9]{5}|CLI[0-9]+'),
           ('rscli', 'minLength', '(?s).+'), ('cdcc', 'type', '(?s).*'), ('cdcpt', 'pattern', '[0-9]{6}'),
           ('dtpce', 'pattern', '(0[1-9]|[12][0-9]|3[01])/(0[1-9]|1[0-2])/[0-9]{4}'), ('qte', 'pattern', '[0-9]+'),
           ('mtht', 'pattern', '-?[0-9]+,[0-9]{2}'), ('mttva', 'pattern', '-?[0-9]+,[0-9]{2}'),
           ('mtttc', 'pattern', '-?[0-9]+,[0-9]{2}'), ('flgano', 'enum', '[01]?')),
reasons AS (
    SELECT line, min(field || ':' || IF(value IS NULL, 'type', rule)) FILTER (NOT rewritten) AS motif_initial,
           min(field || ':' || IF(value IS NULL, 'type', rule)) FILTER (rewritten) AS motif_rejet
    FROM versions UNPIVOT INCLUDE NULLS (
        value FOR field IN (cdsoc, numpce, cdcli, rscli, cdcc, cdcpt, dtpce, qte, mtht, mttva, mtttc, flgano))
    JOIN rules USING (field)
    WHERE regexp_full_match(value, shape) IS NOT TRUE
    GROUP BY line)
SELECT cdsoc, numpce, cdcli, rscli, cdcc, cdcpt, dtpce, qte, mtht, mttva, mtttc, flgano,
       motif_initial, motif_rejet, motif_rejet IS NULL AS recovered
FROM versions JOIN reasons USING (line) WHERE rewritten
