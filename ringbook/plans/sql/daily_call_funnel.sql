-- uses: described_calls
SELECT date, site, count(*) AS n_logged, count(*) FILTER (actual_call) AS n_dialled,
       count(*) FILTER (actual_call AND (morning_at_queued OR afternoon_at_queued)) AS n_queued,
       count(*) FILTER (actual_call AND (morning_answer OR afternoon_answer)) AS n_answered,
       count(*) FILTER (actual_call AND completed) AS n_completed,
       count(*) FILTER (actual_call AND curr_call = 'afternoon') AS n_retried,
       count(*) FILTER (actual_call AND NOT (morning_audio_file_existed AND afternoon_audio_file_existed))
           AS n_fallback,
       n_completed / nullif(n_dialled, 0) AS completion_rate
FROM described_calls GROUP BY date, site
