-- uses: monthly_actuals, budget_in_force, current_forecast
SELECT periode, centre_cout_id, compte_id, montant_reel, montant_budget, montant_forecast,
       montant_reel - montant_budget AS ecart_budget, montant_reel - montant_forecast AS ecart_forecast,
       montant_forecast - montant_budget AS revision_gap
FROM monthly_actuals
FULL JOIN budget_in_force USING (periode, centre_cout_id, compte_id)
FULL JOIN (SELECT *, periode_cible AS periode FROM current_forecast) USING (periode, centre_cout_id, compte_id)
