-- uses: call_events
SELECT uuid, slot, date, phone, count(event_id) AS n_pending, max(event_ts) AS last_pending_ts
FROM (
    SELECT *, 'morning' AS slot FROM calls WHERE morning_at_queued AND morning_endtime IS NULL
    UNION ALL SELECT *, 'afternoon' FROM calls WHERE afternoon_at_queued AND afternoon_endtime IS NULL
)
LEFT JOIN (FROM call_events WHERE NOT active) USING (date, phone)
WHERE actual_call
GROUP BY ALL
