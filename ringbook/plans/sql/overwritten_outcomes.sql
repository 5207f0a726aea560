-- uses: call_events caller_validity
SELECT date, phone, f.event_id AS final_event_id, f.state AS final_state, h.event_id AS hidden_event_id,
       h.state AS hidden_state,
       (f.state IS DISTINCT FROM 'NotAnswered') <> (h.state IS DISTINCT FROM 'NotAnswered') AS answer_flipped
FROM (
    FROM call_events WHERE NOT active
    QUALIFY row_number() OVER (PARTITION BY date, phone ORDER BY event_ts DESC, event_id DESC) = 1
) f
JOIN (
    FROM call_events WHERE NOT active AND NOT inbound
    QUALIFY row_number() OVER (PARTITION BY date, phone ORDER BY event_ts DESC, event_id DESC) = 1
) h USING (date, phone)
JOIN caller_validity USING (date, phone)
WHERE f.inbound
