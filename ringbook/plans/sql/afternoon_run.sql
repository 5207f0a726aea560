-- uses: retry_candidates latest_acks
SELECT uuid, pid, date, phone, 'afternoon' AS curr_call, queued AS afternoon_at_queued,
       queue_status AS afternoon_at_queue_status
FROM retry_candidates JOIN runs USING (date)
LEFT JOIN (FROM latest_acks WHERE slot = 'afternoon') USING (date, phone)
