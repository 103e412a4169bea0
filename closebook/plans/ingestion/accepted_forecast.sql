-- Forecast lines that meet their contract; an impossible date is null.
SELECT * REPLACE (
    IF(periode_cible >= '0001', TRY_CAST(periode_cible AS DATE), NULL) AS periode_cible,
    IF(date_revision >= '0001', TRY_CAST(date_revision AS DATE), NULL) AS date_revision)
FROM fin_forecast f
WHERE forecast_id > 0 AND centre_cout_id > 0 AND compte_id > 0 AND montant_forecast > 0
  AND f.periode_cible SIMILAR TO '[0-9]{4}-[0-9]{2}-[0-9]{2}'
      AND f.date_revision SIMILAR TO '[0-9]{4}-[0-9]{2}-[0-9]{2}'
