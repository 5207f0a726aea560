-- uses: replies explode_responses
SELECT batch_id, date, slot, len(numbers) AS n_numbers, coalesce(n_queued, 0) AS calls_queued, CASE
    WHEN bulk_status LIKE 'BULK ERROR (from client)%' THEN 'client_error'
    WHEN bulk_status IS NOT NULL THEN 'api_error'
    WHEN calls_queued = len(entries) THEN 'ok'
    WHEN calls_queued = 0 THEN 'all_failed'
    ELSE 'partial' END AS verdict
FROM replies LEFT JOIN (
    SELECT batch_id, count(*) AS n_queued FROM explode_responses WHERE status = 'Queued' GROUP BY ALL
) USING (batch_id)
