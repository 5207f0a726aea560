-- The stored ledger by day and by its patients' present status.
SELECT date, status,
       count(*) AS n_logged,
       count(DISTINCT pid) AS n_patients,
       count_if(morning_at_queued) AS n_queued,
       count_if(actual_call AND afternoon_at_queued IS NULL AND morning_endstatus IS DISTINCT FROM 'Completed')
           AS n_to_retry
FROM ledger LEFT JOIN patients USING (pid)
GROUP BY date, status
