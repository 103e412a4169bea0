-- uses: parsed_legacy_lines
SELECT cdsoc, numpce, date_piece, centre_libelle, montant_ht, montant_tva, montant_ttc FROM parsed_legacy_lines
