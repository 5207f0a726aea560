-- uses: retry_candidates
SELECT d.date, count(c.uuid) AS n_logged, count(*) FILTER (actual_call) AS n_actual,
       count(*) FILTER (actual_call AND morning_at_queued IS NULL) AS n_unacknowledged,
       count(r.uuid) AS n_to_retry, count(r.uuid) FILTER (curr_call = 'afternoon') AS n_switched,
       d.date IN (SELECT date FROM runs) AS afternoon_ran
FROM (SELECT date FROM calls UNION SELECT date FROM runs) d
LEFT JOIN calls c ON c.date = d.date LEFT JOIN retry_candidates r ON r.uuid = c.uuid
GROUP BY d.date
