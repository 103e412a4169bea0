SELECT cdcli, max(c.client_id) AS client_id, IF(count(c.client_id) > 0, 100, NULL)::DOUBLE AS score,
       count(c.client_id) AS candidates
FROM erp_client e LEFT JOIN crm_client c ON c.siret = e.siret AND c.siret <> ''
GROUP BY cdcli
