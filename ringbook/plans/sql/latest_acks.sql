-- What the last batch that sent a number says about it, per date and slot.
-- uses: replies explode_responses
SELECT s.date, s.slot, phone, batch_id,
       CASE WHEN bulk_status IS NOT NULL THEN false
            WHEN pos IS NOT NULL THEN status IS NOT DISTINCT FROM 'Queued' END AS queued,
       coalesce(bulk_status, status) AS queue_status
FROM (
    FROM (SELECT batch_id, date, slot, bulk_status, unnest(numbers) AS phone FROM replies)
    QUALIFY row_number() OVER (PARTITION BY date, slot, phone ORDER BY batch_id DESC) = 1
) s
LEFT JOIN (
    FROM explode_responses QUALIFY row_number() OVER (PARTITION BY batch_id, phone ORDER BY pos DESC) = 1
) USING (batch_id, phone)
