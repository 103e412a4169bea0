-- uses: accepted_forecast
SELECT periode_cible, centre_cout_id, compte_id, date_revision, forecast_id,
       montant_forecast::DECIMAL(18, 2) AS montant_forecast
FROM accepted_forecast WHERE periode_cible IS NOT NULL AND date_revision IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY periode_cible, centre_cout_id, compte_id
    ORDER BY date_revision DESC, forecast_id DESC, montant_forecast DESC) = 1
