-- uses: programme_calendar
SELECT w.*, count(DISTINCT event_id) AS n_events, count(DISTINCT callerNumber) AS n_callers
FROM programme_calendar w LEFT JOIN callbacks ON start_ts < event_ts AND event_ts <= end_ts
GROUP BY ALL
