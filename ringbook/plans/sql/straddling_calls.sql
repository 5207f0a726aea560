-- uses: call_events call_sessions
WITH ended AS (
    SELECT start_event_id, s.date, s.phone, start_ts, e.event_ts AS end_ts, end_state, e.date AS end_date
    FROM call_sessions
    JOIN call_events s ON s.event_id = start_event_id
    JOIN call_events e ON e.event_id = end_event_id
    WHERE NOT s.inbound
)
SELECT * EXCLUDE (end_date), 'midnight' AS boundary FROM ended WHERE date <> end_date
UNION ALL BY NAME
SELECT * EXCLUDE (end_date, cutover_ts), 'cutover' AS boundary
FROM ended JOIN runs USING (date) WHERE start_ts < cutover_ts AND cutover_ts <= end_ts
