-- uses: eligible_patients reminder_due call_type
SELECT pid, phone, langpref, string_split(site, '-')[1] AS site, coalesce(t.call_type, 'wk4') AS call_type,
       phoneowner
FROM (FROM eligible_patients INTERSECT FROM reminder_due) LEFT JOIN call_type t USING (pid)
