-- CRM sales without nulls whose numbers are all positive.
SELECT * FROM crm_vente
WHERE vente_id > 0 AND date_vente IS NOT NULL AND centre_cout_id > 0 AND compte_id > 0
  AND produit_id > 0 AND client_id > 0 AND montant_reel > 0 AND quantite > 0
