-- The calls of one day that the afternoon run would try again.
SELECT uuid, pid, phone, language, site, call_type, phone_type
FROM calls
WHERE date = :run_date
  AND actual_call
  AND afternoon_at_queued IS NULL
  AND morning_endstatus IS DISTINCT FROM 'Completed'
