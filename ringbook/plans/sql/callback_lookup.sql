-- uses: call_events caller_validity
SELECT event_id, coalesce(n_calls, 0) AS n_matches, uuid, site, language, call_type, curr_call, phone_type
FROM call_events LEFT JOIN caller_validity USING (date, phone)
