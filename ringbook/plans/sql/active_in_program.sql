SELECT * FROM patients
WHERE status = 'active'
  AND (status_detail = 'otp' OR status_detail = 'moving' AND movement_detail = 'to_otp')
