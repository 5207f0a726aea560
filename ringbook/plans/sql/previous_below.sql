SELECT DISTINCT pid, date,
       (SELECT max(m.date) FROM calls m WHERE m.pid = c.pid AND m.call_type = 'drop' AND m.date < c.date)
           AS last_missed_call
FROM calls c
