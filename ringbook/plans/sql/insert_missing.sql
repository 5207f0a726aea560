-- uses: offered_inserts
SELECT * EXCLUDE (change_id, batch_id, complete), change_id
FROM offered_inserts ANTI JOIN calls USING (uuid)
WHERE complete
QUALIFY change_id = min(change_id) OVER (PARTITION BY uuid)
