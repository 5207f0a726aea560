-- uses: call_events
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY phone ORDER BY event_ts, event_id) AS place
    FROM call_events WHERE phone IS NOT NULL
)
SELECT s.event_id AS start_event_id, s.phone, s.event_ts AS start_ts, s.direction, e.event_id AS end_event_id,
       e.state AS end_state, (epoch_us(e.event_ts) - epoch_us(s.event_ts)) // 1000 AS elapsed_ms
FROM numbered s LEFT JOIN numbered e
    ON e.phone = s.phone AND e.place = s.place + 1 AND NOT e.active AND e.event_ts <= s.event_ts + INTERVAL 2 HOUR
WHERE s.active
