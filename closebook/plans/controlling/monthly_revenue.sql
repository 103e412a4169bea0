-- uses: accepted_sales
SELECT strftime(date_vente, '%Y-%m') AS mois, sum(montant_reel) AS ca, count(DISTINCT client_id) AS clients_actifs
FROM accepted_sales GROUP BY mois
