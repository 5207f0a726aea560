-- uses: union_cohorts
SELECT *, row_number() OVER (PARTITION BY phone ORDER BY call_type, pid) = 1 AS actual_call
FROM (
    SELECT pid, DATE '2024-01-15' AS date, min(call_type) AS call_type, site, langpref AS language, phone,
           phoneowner AS phone_type
    FROM union_cohorts GROUP BY ALL
)
