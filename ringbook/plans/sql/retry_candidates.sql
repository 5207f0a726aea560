SELECT uuid, pid, date, phone, language, site, call_type, phone_type FROM calls
WHERE actual_call AND afternoon_at_queued IS NULL AND morning_endstatus IS DISTINCT FROM 'Completed'
