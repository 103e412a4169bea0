-- Products that meet their contract.
SELECT * FROM crm_produit
WHERE produit_id >= 1 AND code SIMILAR TO 'PRD[0-9]{4}' AND libelle <> ''
  AND famille IN ('Électronique', 'Mobilier', 'Textile', 'Alimentaire', 'Cosmétique')
