-- uses: event_objects, event_members
WITH required AS (SELECT unnest(['timestamp', 'event_type', 'niveau', 'client_id', 'session_id', 'user_agent'])
    AS field),
described AS (
    SELECT event_id, field, coalesce(json_type(member), 'NULL') AS kind, member ->> '$' AS text,
           TRY_CAST(member ->> '$' AS DOUBLE) AS number
    FROM event_members),
judged AS (
    SELECT event_id, field, CASE
        WHEN field IN ('client_id', 'produit_id') THEN CASE
            WHEN kind NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE') OR number <> floor(number) THEN 'type'
            WHEN number < 1 THEN 'minimum' END
        WHEN field <> 'message' AND field NOT IN (SELECT field FROM required) THEN 'additionalProperties'
        WHEN kind <> 'VARCHAR' THEN 'type'
        WHEN field IN ('session_id', 'user_agent', 'message') AND text = '' THEN 'minLength'
        WHEN field = 'niveau' AND text NOT IN ('info', 'warning', 'error') THEN 'enum'
        WHEN field = 'event_type' AND text NOT IN (
            'login', 'view_product', 'add_to_cart', 'purchase_attempt', 'purchase_success', 'error') THEN 'enum'
        END AS rule
    FROM described)
SELECT * FROM judged WHERE rule IS NOT NULL
UNION ALL
SELECT event_id, field, 'required'
FROM (SELECT event_id, unnest((SELECT list(field) FROM required)) AS field FROM event_objects)
ANTI JOIN event_members USING (event_id, field)
UNION ALL
SELECT event_id, '$', 'type' FROM app_log ANTI JOIN event_objects USING (event_id)
