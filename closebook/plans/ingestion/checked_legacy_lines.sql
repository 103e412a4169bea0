-- Every legacy line, with whether it meets its contract.
SELECT *, coalesce(
    cdsoc SIMILAR TO '[0-9]{4}' AND numpce SIMILAR TO 'V[0-9]{6}' AND cdcli SIMILAR TO '[0-9]{5}|CLI[0-9]+'
        AND rscli <> ''
    AND cdcc IS NOT NULL AND cdcpt SIMILAR TO '[0-9]{6}' AND qte SIMILAR TO '[0-9]+' AND flgano IN ('0', '1', '')
    AND dtpce SIMILAR TO '[0-9]{2}/[0-9]{2}/[0-9]{4}' AND dtpce[1:2] BETWEEN '01' AND '31' AND dtpce[4:5] BETWEEN '01'
        AND '12'
    AND mtht SIMILAR TO '-?[0-9]+,[0-9]{2}' AND mttva SIMILAR TO '-?[0-9]+,[0-9]{2}'
        AND mtttc SIMILAR TO '-?[0-9]+,[0-9]{2}',
    false) AS accepted
FROM erp_ligne
