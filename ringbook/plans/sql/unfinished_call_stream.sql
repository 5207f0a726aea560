-- uses: call_events
SELECT event_id, phone, event_ts AS start_ts FROM call_events s
WHERE active AND NOT inbound AND phone IS NOT NULL AND NOT EXISTS (
    FROM call_events e
    WHERE NOT e.active AND e.phone = s.phone AND e.event_ts BETWEEN s.event_ts AND s.event_ts + INTERVAL 15 MINUTE)
