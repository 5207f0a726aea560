-- uses: call_events caller_validity
SELECT date, phone, CASE WHEN curr_call = 'morning' THEN 'morning' WHEN n_calls > 0 THEN 'afternoon' END AS slot,
       coalesce(n_calls, 0) AS n_matches, event_id, state IS DISTINCT FROM 'NotAnswered' AS answer,
       state AS endstatus, duration, event_ts AS endtime
FROM call_events LEFT JOIN caller_validity USING (date, phone)
WHERE NOT active
QUALIFY row_number() OVER (PARTITION BY date, phone ORDER BY event_ts DESC, event_id DESC) = 1
