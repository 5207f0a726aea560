SELECT pid, phone, '+234' || ltrim(phone, '0') AS number FROM patients
