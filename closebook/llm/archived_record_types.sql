SELECT page_id, strlen(payload) AS payload_bytes, if(page_id = original, 'response', 'revisit') AS record_type,
       nullif(original, page_id) AS refers_to
FROM (SELECT page_id, coalesce(html, '') AS payload, min(page_id) OVER (PARTITION BY payload) AS original FROM pages)
