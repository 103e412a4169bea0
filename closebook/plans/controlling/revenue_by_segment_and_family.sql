-- uses: accepted_sales
SELECT trimestre, segment, famille, sum(montant_reel) AS ca, sum(quantite)::BIGINT AS quantite,
       count(DISTINCT client_id) AS clients_actifs
FROM (
    SELECT strftime(date_vente, '%Y-Q') || quarter(date_vente) AS trimestre, coalesce(segment, 'Inconnu') AS segment,
           coalesce(famille, 'Inconnu') AS famille, montant_reel, quantite, client_id
    FROM accepted_sales LEFT JOIN crm_client USING (client_id) LEFT JOIN crm_produit USING (produit_id))
GROUP BY trimestre, CUBE (segment, famille)
