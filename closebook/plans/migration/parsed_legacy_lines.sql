-- Every legacy line with its typed date, centre and amounts.
-- uses: checked_legacy_lines
SELECT *,
       IF(dtpce SIMILAR TO '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}' AND dtpce NOT LIKE '%/0000',
          try_strptime(dtpce, '%d/%m/%Y')::DATE, NULL) AS date_piece,
       CASE WHEN cdcc SIMILAR TO '[\s\pZ]*(CC01|CC1|01)[\s\pZ]*' THEN 'Ventes'
            WHEN cdcc SIMILAR TO '[\s\pZ]*(CC02|CC2)[\s\pZ]*' THEN 'Marketing'
            WHEN cdcc SIMILAR TO '[\s\pZ]*(CC03|CC3|03)[\s\pZ]*' THEN 'Production'
            WHEN cdcc SIMILAR TO '[\s\pZ]*' THEN 'Non affecté' END AS centre_libelle,
       IF(mtht SIMILAR TO '-?[0-9]+([,.][0-9]{1,2})?', TRY_CAST(replace(mtht, ',', '.') AS DECIMAL(18, 2)), NULL)
           AS montant_ht,
       IF(mttva SIMILAR TO '-?[0-9]+([,.][0-9]{1,2})?', TRY_CAST(replace(mttva, ',', '.') AS DECIMAL(18, 2)), NULL)
           AS montant_tva,
       IF(mtttc SIMILAR TO '-?[0-9]+([,.][0-9]{1,2})?', TRY_CAST(replace(mtttc, ',', '.') AS DECIMAL(18, 2)), NULL)
           AS montant_ttc
FROM checked_legacy_lines
