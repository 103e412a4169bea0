SELECT libelle, count(*) AS customer_count, count(DISTINCT siret) FILTER (siret <> '') AS siret_count,
       min(client_id) AS first_client_id, max(client_id) AS last_client_id
FROM crm_client WHERE libelle IS NOT NULL
GROUP BY libelle HAVING count(*) > 1
