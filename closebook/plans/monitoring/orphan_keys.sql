WITH orphans (table_name, column_name, orphan_id) AS (
    SELECT 'crm_vente', 'centre_cout_id', centre_cout_id FROM crm_vente ANTI JOIN fin_centre USING (centre_cout_id)
    UNION ALL SELECT 'crm_vente', 'compte_id', compte_id FROM crm_vente ANTI JOIN fin_compte USING (compte_id)
    UNION ALL SELECT 'crm_vente', 'client_id', client_id FROM crm_vente ANTI JOIN crm_client USING (client_id)
    UNION ALL SELECT 'crm_vente', 'produit_id', produit_id FROM crm_vente ANTI JOIN crm_produit USING (produit_id)
    UNION ALL SELECT 'fin_budget', 'centre_cout_id', centre_cout_id FROM fin_budget ANTI JOIN fin_centre
        USING (centre_cout_id)
    UNION ALL SELECT 'fin_budget', 'compte_id', compte_id FROM fin_budget ANTI JOIN fin_compte USING (compte_id)
    UNION ALL SELECT 'fin_budget', 'version_id', version_id FROM fin_budget ANTI JOIN fin_version USING (version_id)
    UNION ALL SELECT 'fin_forecast', 'centre_cout_id', centre_cout_id
              FROM fin_forecast ANTI JOIN fin_centre USING (centre_cout_id)
    UNION ALL SELECT 'fin_forecast', 'compte_id', compte_id FROM fin_forecast ANTI JOIN fin_compte USING (compte_id)
    UNION ALL SELECT 'fin_centre', 'centre_parent_id', c.centre_parent_id
              FROM fin_centre c ANTI JOIN fin_centre p ON p.centre_cout_id = c.centre_parent_id)
SELECT *, count(*) AS row_count FROM orphans WHERE orphan_id IS NOT NULL GROUP BY ALL
