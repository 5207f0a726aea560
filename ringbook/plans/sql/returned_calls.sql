-- uses: call_events
SELECT r.event_id, r.phone, c.event_id AS cause_event_id, c.state AS cause_state,
       (epoch_us(r.event_ts) - epoch_us(c.event_ts)) // 1000000 AS wait_seconds
FROM (FROM call_events WHERE active AND inbound AND phone IS NOT NULL) r
LEFT JOIN (FROM call_events WHERE NOT active AND NOT inbound) c
    ON c.phone = r.phone AND c.event_ts < r.event_ts AND c.event_ts >= r.event_ts - INTERVAL 24 HOUR
QUALIFY row_number() OVER (PARTITION BY r.event_id ORDER BY c.event_ts DESC, c.event_id DESC) = 1
