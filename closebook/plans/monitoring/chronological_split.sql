-- uses: halved_sales
SELECT vente_id, date_vente, IF(older, 'baseline', 'current') AS half FROM halved_sales
