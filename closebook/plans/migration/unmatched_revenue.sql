-- uses: erp_migration
SELECT m.cdcli, e.cdcli IS NOT NULL AS listed, rscli, count(*) AS line_count,
       coalesce(sum(montant_ht), 0) AS montant_ht, max(date_piece) AS last_date
FROM erp_migration m LEFT JOIN erp_client e ON e.cdcli = m.cdcli
WHERE ligne_valide AND client_id IS NULL
GROUP BY ALL
