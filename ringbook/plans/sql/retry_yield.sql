SELECT coalesce(morning_endstatus,
                CASE morning_at_queued WHEN true THEN 'no_outcome' WHEN false THEN 'not_queued' ELSE 'no_ack' END)
           AS morning_result,
       phone_type, count(*) AS n_retried, count(*) FILTER (afternoon_at_queued) AS n_queued,
       count(*) FILTER (afternoon_endstatus = 'Completed') AS n_completed,
       n_completed / n_retried AS completion_rate,
       median(afternoon_duration::DOUBLE) FILTER (afternoon_endstatus = 'Completed') AS median_seconds
FROM calls WHERE actual_call AND afternoon_at_queued IS NOT NULL
GROUP BY 1, 2
