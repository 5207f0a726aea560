-- uses: ledger_merge
SELECT uuid, last_change_id, m.uuid IS NOT NULL AS present, pid, date, morning_at_queued,
       morning_at_queue_status, note
FROM (
    SELECT uuid, max(change_id) AS last_change_id FROM ledger_changes
    WHERE op IN ('insert', 'update', 'delete') AND uuid IS NOT NULL GROUP BY uuid
)
LEFT JOIN ledger_merge m USING (uuid)
