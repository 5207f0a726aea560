-- uses: morning_run
SELECT stage, date, status, count(*) AS n_logged, count(DISTINCT pid) AS n_patients,
       count(*) FILTER (morning_at_queued) AS n_queued,
       count(*) FILTER (actual_call AND afternoon_at_queued IS NULL AND morning_endstatus IS DISTINCT FROM 'Completed')
           AS n_to_retry
FROM (SELECT unnest(['before', 'after']) AS stage, * FROM calls UNION ALL BY NAME SELECT 'after' AS stage, * FROM morning_run)
LEFT JOIN patients USING (pid)
GROUP BY ALL
