-- A stored row is an insert that came before all changes. The first that no delete follows is the final row.
-- uses: offered_inserts
WITH final_rows AS (
    FROM (
        FROM calls UNION ALL BY NAME
        SELECT * EXCLUDE (change_id, batch_id, complete), change_id AS born FROM offered_inserts WHERE complete
    ) r
    WHERE NOT EXISTS (
        FROM ledger_changes d WHERE op = 'delete' AND d.uuid = r.uuid AND (born IS NULL OR change_id > born))
    QUALIFY row_number() OVER (PARTITION BY uuid ORDER BY born NULLS FIRST) = 1
), last_updates AS (
    SELECT u.* FROM ledger_changes u JOIN final_rows USING (uuid)
    WHERE op = 'update' AND (born IS NULL OR change_id > born)
    QUALIFY change_id = max(change_id) OVER (PARTITION BY uuid)
)
SELECT r.* EXCLUDE (born) REPLACE (
    if(op IS NULL, r.morning_at_queued, u.morning_at_queued) AS morning_at_queued,
    if(op IS NULL, r.morning_at_queue_status, u.morning_at_queue_status) AS morning_at_queue_status,
    if(op IS NULL, r.note, u.note) AS note)
FROM final_rows r LEFT JOIN last_updates u USING (uuid)
