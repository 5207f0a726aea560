-- uses: eligible_patients absentee_due
SELECT pid, phone, langpref, string_split(site, '-')[1] AS site, 'drop' AS call_type, phoneowner
FROM (FROM eligible_patients INTERSECT FROM absentee_due) LEFT JOIN enrollments USING (pid)
