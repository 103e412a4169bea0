-- uses: parsed_legacy_lines, reconcile_customers
SELECT cdsoc,
       CASE WHEN NOT accepted THEN 'rejected' WHEN centre_libelle IS NULL THEN 'invalid'
            WHEN client_id IS NULL THEN 'unmatched' ELSE 'loaded' END AS outcome,
       count(*) AS line_count, count(*) / sum(count(*)) OVER (PARTITION BY cdsoc) AS line_share,
       coalesce(sum(montant_ht) FILTER (mtht SIMILAR TO '-?[0-9]{1,16},[0-9]{2}'), 0) AS montant_ht
FROM parsed_legacy_lines LEFT JOIN reconcile_customers USING (cdcli)
GROUP BY 1, 2
