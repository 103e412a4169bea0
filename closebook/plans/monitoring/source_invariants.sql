-- uses: event_objects, event_members
WITH tallies (rule, checked, kept) AS (
    SELECT 'vente_positive', count(*), count(*) FILTER (montant_reel > 0) FROM crm_vente
    UNION ALL SELECT 'budget_positive', count(*), count(*) FILTER (montant_budget > 0) FROM fin_budget
    UNION ALL SELECT 'forecast_positive', count(*), count(*) FILTER (montant_forecast > 0) FROM fin_forecast
    UNION ALL SELECT 'vente_complete', count(*), (SELECT count(*) FROM crm_vente WHERE COLUMNS(*) IS NOT NULL)
    FROM crm_vente
    UNION ALL SELECT 'vente_client_range', count(*),
                     count(*) FILTER (client_id BETWEEN 1 AND (SELECT max(client_id) FROM crm_client)) FROM crm_vente
    UNION ALL SELECT 'vente_produit_range', count(*),
                     count(*) FILTER (produit_id BETWEEN 1 AND (SELECT max(produit_id) FROM crm_produit)) FROM crm_vente
    UNION ALL SELECT 'erp_net_not_negative', count(*), count(*) FILTER (replace(mtht, ',', '.')::DOUBLE >= 0)
              FROM erp_ligne WHERE mtht SIMILAR TO '-?[0-9]+,[0-9]{2}'
    UNION ALL SELECT 'message_only_on_error', count(*), count(*) FILTER (
                  (event_id IN (SELECT event_id FROM event_members WHERE field = 'message'))
                  = (event_id IN (SELECT event_id FROM event_members
                      WHERE field = 'event_type' AND member = '"error"')))
              FROM event_objects)
SELECT rule, checked, checked - kept AS violations, checked = kept AS holds FROM tallies
