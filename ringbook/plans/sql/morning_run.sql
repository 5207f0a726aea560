-- uses: morning_plan latest_acks
SELECT p.*, if(actual_call, queued, NULL) AS morning_at_queued,
       if(actual_call, queue_status, NULL) AS morning_at_queue_status
FROM morning_plan p LEFT JOIN (FROM latest_acks WHERE slot = 'morning') USING (date, phone)
WHERE site IS NOT NULL AND language IS NOT NULL AND phone_type IS NOT NULL
