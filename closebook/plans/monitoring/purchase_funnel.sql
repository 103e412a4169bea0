-- uses: stage_events
WITH timed AS MATERIALIZED (FROM stage_events WHERE event_ts IS NOT NULL),
sessions AS (
    SELECT session_id, date_trunc('month', min(event_ts))::DATE AS periode,
           first(client_id ORDER BY event_ts, event_id) AS client_id, bool_or(event_type = 'error') AS failed
    FROM timed GROUP BY session_id),
chains AS (
    SELECT v.session_id, count(c.event_id) AS carts, count(a.event_id) AS attempts, count(s.event_id) AS successes
    FROM timed v
    LEFT JOIN timed c ON c.session_id = v.session_id AND c.event_type = 'add_to_cart' AND c.event_ts >= v.event_ts
    LEFT JOIN timed a ON a.session_id = v.session_id AND a.event_type = 'purchase_attempt' AND a.event_ts >= c.event_ts
    LEFT JOIN timed s ON s.session_id = v.session_id AND s.event_type = 'purchase_success' AND s.event_ts >= a.event_ts
    WHERE v.event_type = 'view_product' GROUP BY v.session_id)
SELECT periode, coalesce(segment, 'Inconnu') AS segment, count(*) AS sessions, count(carts) AS viewed,
       count(*) FILTER (carts > 0) AS carted, count(*) FILTER (attempts > 0) AS attempted,
       count(*) FILTER (successes > 0) AS purchased, count(*) FILTER (failed) AS with_error
FROM sessions LEFT JOIN chains USING (session_id) LEFT JOIN crm_client USING (client_id)
GROUP BY 1, 2
