WITH cells (table_name, row_id, column_name, holds, rule) AS (
    SELECT 'crm_client', client_id, unnest(['client_id', 'code', 'libelle', 'segment', 'siret']),
           unnest([client_id >= 1, code SIMILAR TO 'CLI[0-9]{5}', libelle <> '',
                   segment IN ('Grand compte', 'PME', 'Particulier', 'Revendeur'), siret SIMILAR TO '[0-9]{14}']),
           unnest(['minimum', 'pattern', 'minLength', 'enum', 'pattern'])
    FROM crm_client
    UNION ALL
    SELECT 'crm_produit', produit_id, unnest(['produit_id', 'code', 'libelle', 'famille']),
           unnest([produit_id >= 1, code SIMILAR TO 'PRD[0-9]{4}', libelle <> '',
                   famille IN ('Électronique', 'Mobilier', 'Textile', 'Alimentaire', 'Cosmétique')]),
           unnest(['minimum', 'pattern', 'minLength', 'enum'])
    FROM crm_produit
    UNION ALL
    SELECT 'fin_centre', centre_cout_id, unnest(['centre_cout_id', 'code', 'libelle', 'responsable']),
           unnest([centre_cout_id >= 1, code SIMILAR TO 'CC[0-9]{3}', libelle <> '', responsable >= '']),
           unnest(['minimum', 'pattern', 'minLength', 'type'])
    FROM fin_centre
    UNION ALL
    SELECT 'fin_compte', compte_id, unnest(['compte_id', 'code_compte', 'libelle', 'nature']),
           unnest([compte_id >= 1, code_compte SIMILAR TO '[0-9]{4}', libelle <> '', nature IN ('charge', 'produit')]),
           unnest(['minimum', 'pattern', 'minLength', 'enum'])
    FROM fin_compte
    UNION ALL
    SELECT 'fin_version', version_id, unnest(['version_id', 'libelle', 'date_validation']),
           unnest([version_id >= 1, libelle <> '', date_validation SIMILAR TO '[0-9]{4}-[0-9]{2}-[0-9]{2}']),
           unnest(['minimum', 'minLength', 'pattern'])
    FROM fin_version)
SELECT table_name, row_id, column_name, IF(holds IS NULL, 'type', rule) AS rule FROM cells WHERE holds IS NOT TRUE
