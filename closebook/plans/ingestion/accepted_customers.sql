-- CRM customers that meet their contract.
SELECT * FROM crm_client
WHERE client_id >= 1 AND code SIMILAR TO 'CLI[0-9]{5}' AND libelle <> '' AND siret SIMILAR TO '[0-9]{14}'
  AND segment IN ('Grand compte', 'PME', 'Particulier', 'Revendeur')
