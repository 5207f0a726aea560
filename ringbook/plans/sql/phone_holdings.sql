FROM (SELECT pid, phone FROM calls UNION SELECT pid, '+234' || ltrim(phone, '0') FROM patients)
WHERE phone <> '+234'
