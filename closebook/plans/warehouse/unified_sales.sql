-- uses: accepted_sales, accepted_centres, accepted_accounts, erp_migration
SELECT vente_id::VARCHAR AS id_ligne, date_vente, centre_cout_id, compte_id, produit_id, client_id, montant_reel,
       'CRM' AS source
FROM accepted_sales
UNION ALL
SELECT numpce, date_piece,
       coalesce((SELECT min(centre_cout_id) FROM accepted_centres
           WHERE libelle = nullif(centre_libelle, 'Non affecté')), 0),
       account, NULL, client_id, montant_ht, 'ERP_LEGACY'
FROM (SELECT *, (SELECT min(compte_id) FROM accepted_accounts WHERE libelle = 'Ventes produits') AS account
    FROM erp_migration)
WHERE ligne_valide AND client_id IS NOT NULL AND account IS NOT NULL
