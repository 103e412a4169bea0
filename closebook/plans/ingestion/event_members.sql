-- The top-level members of each event; the last of a repeated key counts.
-- uses: event_objects
SELECT event_id, field, arg_max(member, place) AS member
FROM (
    SELECT event_id, unnest(json_keys(object)) AS field, unnest(json_extract(object, '$.*')) AS member,
           generate_subscripts(json_keys(object), 1) AS place
    FROM event_objects)
GROUP BY ALL
