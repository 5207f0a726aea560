-- uses: latest_acks
SELECT uuid, slot, batch_id, queued, queue_status FROM calls JOIN latest_acks USING (date, phone)
WHERE actual_call AND slot IN ('morning', 'afternoon')
