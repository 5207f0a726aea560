SELECT uuid, c.pid, c.date, u.morning_at_queued, u.morning_at_queue_status, u.note,
       count(*) OVER (PARTITION BY uuid) AS n_updates,
       (u.morning_at_queued, u.morning_at_queue_status, u.note)
           IS DISTINCT FROM (c.morning_at_queued, c.morning_at_queue_status, c.note) AS changed
FROM calls c JOIN ledger_changes u USING (uuid)
WHERE op = 'update'
QUALIFY change_id = max(change_id) OVER (PARTITION BY uuid)
