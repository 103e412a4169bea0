-- uses: monthly_actuals, accepted_forecast
SELECT compte_id, date_diff('month', date_revision, periode)::INT AS lead_months, count(*) AS pair_count,
       sum(montant_reel) AS actual_total, sum(montant_forecast - montant_reel) AS bias,
       sum(abs(montant_forecast - montant_reel)) AS abs_error, abs_error::DOUBLE / actual_total AS wape
FROM monthly_actuals JOIN (SELECT *, periode_cible AS periode FROM accepted_forecast)
    USING (periode, centre_cout_id, compte_id)
WHERE date_revision IS NOT NULL
GROUP BY 1, 2
