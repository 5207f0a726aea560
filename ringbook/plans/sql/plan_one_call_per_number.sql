-- uses: morning_plan
SELECT pid, phone, call_type, elected AS actual_call, elected <> as_typed AS differs
FROM (
    SELECT pid, phone, call_type, actual_call AS as_typed,
           row_number() OVER (PARTITION BY phone ORDER BY call_type, pid) = 1
           AND NOT EXISTS (FROM calls c WHERE c.date = p.date AND c.phone = p.phone AND c.actual_call) AS elected
    FROM morning_plan p
)
