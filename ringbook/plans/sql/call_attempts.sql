SELECT uuid, 'morning' AS slot, pid, date, phone, morning_at_queued AS queued,
       morning_at_queue_status AS queue_status, morning_answer AS answer, morning_endstatus AS endstatus,
       morning_duration AS duration, morning_endtime AS endtime, morning_audio_file_name AS audio_file_name,
       morning_audio_file_existed AS audio_file_existed
FROM calls WHERE actual_call
UNION ALL
SELECT uuid, 'afternoon', pid, date, phone, afternoon_at_queued, afternoon_at_queue_status, afternoon_answer,
       afternoon_endstatus, afternoon_duration, afternoon_endtime, afternoon_audio_file_name,
       afternoon_audio_file_existed
FROM calls
WHERE actual_call AND (curr_call <> 'morning' OR coalesce(
    afternoon_at_queued::TEXT, afternoon_at_queue_status, afternoon_answer::TEXT, afternoon_endstatus,
    afternoon_duration::TEXT, afternoon_endtime::TEXT, afternoon_audio_file_name,
    afternoon_audio_file_existed::TEXT) IS NOT NULL)
