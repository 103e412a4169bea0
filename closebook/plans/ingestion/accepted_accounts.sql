-- Accounts that meet their contract.
SELECT * FROM fin_compte
WHERE compte_id >= 1 AND code_compte SIMILAR TO '[0-9]{4}' AND libelle <> '' AND nature IN ('charge', 'produit')
