-- uses: parsed_legacy_lines, reconcile_customers
SELECT cdsoc, numpce, cdcli, client_id, round(coalesce(score, 0)::DECIMAL(18, 9), 1)::DOUBLE AS score, methode,
       centre_libelle, cdcpt AS compte_code, date_piece, montant_ht, montant_tva, montant_ttc,
       centre_libelle IS NOT NULL AS ligne_valide, IF(ligne_valide, NULL, 'centre_cout_inconnu') AS motif_rejet
FROM parsed_legacy_lines LEFT JOIN reconcile_customers USING (cdcli)
WHERE accepted
