-- uses: morning_plan
SELECT pid, 'null_site' AS problem, phone FROM morning_plan WHERE site IS NULL
UNION ALL SELECT pid, 'null_language', phone FROM morning_plan WHERE language IS NULL
UNION ALL SELECT pid, 'null_phone_type', phone FROM morning_plan WHERE phone_type IS NULL
UNION ALL SELECT pid, 'several_enrolments', phone FROM morning_plan p
    WHERE (SELECT count(*) FROM enrollments e WHERE e.pid = p.pid) > 1
UNION ALL SELECT pid, 'phone_clash', phone FROM morning_plan p
    WHERE actual_call AND (
        EXISTS (FROM morning_plan o WHERE o.phone = p.phone AND o.actual_call AND o.pid <> p.pid)
        OR EXISTS (FROM calls c WHERE c.phone = p.phone AND c.actual_call AND c.date = p.date))
