-- uses: replies explode_responses
SELECT batch_id, phone, coalesce(s.n, 0) AS n_sent, coalesce(e.n, 0) AS n_entries, CASE
    WHEN e.n IS NULL THEN 'no_entry'
    WHEN s.n IS NULL THEN 'not_sent'
    WHEN n_statuses > 1 THEN 'conflicting'
    WHEN s.n <> e.n THEN 'count_differs' END AS issue
FROM (
    SELECT *, count(*) AS n
    FROM (SELECT batch_id, unnest(numbers) AS phone FROM replies WHERE bulk_status IS NULL) GROUP BY ALL
) s
FULL JOIN (
    SELECT batch_id, phone, count(*) AS n, count(DISTINCT status) AS n_statuses FROM explode_responses GROUP BY ALL
) e USING (batch_id, phone)
WHERE phone IS NOT NULL AND issue IS NOT NULL
