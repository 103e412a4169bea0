-- uses: event_members, event_contract_check
SELECT event_id,
       IF(fields['timestamp'] SIMILAR TO '[0-9]{4}-[0-9]{2}-[0-9]{2}T([01][0-9]|2[0-3])(:[0-5][0-9]){2}(\.[0-9]{1,6})?'
          AND fields['timestamp'] >= '0001', TRY_CAST(fields['timestamp'] AS TIMESTAMP), NULL) AS event_ts,
       fields['event_type'] AS event_type, fields['niveau'] AS niveau,
       TRY_CAST(fields['client_id'] AS BIGINT) AS client_id, fields['session_id'] AS session_id,
       TRY_CAST(fields['produit_id'] AS BIGINT) AS produit_id
FROM (
    SELECT event_id, map_from_entries(list((field, member ->> '$'))) AS fields
    FROM event_members ANTI JOIN event_contract_check USING (event_id)
    GROUP BY event_id)
