-- uses: flag_actual_call call_id
SELECT uuid, pid, date, call_type, site, language, actual_call, false AS morning_answer,
       '+234' || ltrim(phone, '0') AS phone, 'morning' AS curr_call, phone_type
FROM flag_actual_call JOIN call_id USING (pid)
