-- uses: call_events programme_calendar
SELECT event_id, event_ts, week, start_ts, end_ts
FROM call_events LEFT JOIN programme_calendar ON start_ts < event_ts AND event_ts <= end_ts
