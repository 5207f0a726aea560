-- uses: replies
SELECT batch_id, date, slot, unnest(list_distinct(numbers)) AS phone, false AS queued, bulk_status AS queue_status
FROM replies WHERE bulk_status IS NOT NULL
