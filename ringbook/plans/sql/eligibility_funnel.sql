-- uses: in_call_arm
SELECT site, reason, count(*) AS n_patients, count(*) / sum(count(*)) OVER (PARTITION BY site) AS share
FROM (
    SELECT string_split(site, '-')[1] AS site, nvdate - DATE '2024-01-15' AS gap, CASE
        WHEN status IS DISTINCT FROM 'active' THEN 'not_active'
        WHEN (status_detail = 'otp' OR status_detail = 'moving' AND movement_detail = 'to_otp') IS NOT TRUE
            THEN 'not_outpatient'
        WHEN b_phoneconsent IS NOT TRUE THEN 'no_consent'
        WHEN phone IS NULL THEN 'no_phone'
        WHEN pid NOT IN (SELECT pid FROM in_call_arm) THEN 'not_in_call_arm'
        WHEN nvdate IS NULL THEN 'no_visit_date'
        WHEN gap IN (1, -6, -13, -20) THEN 'reminder'
        WHEN gap IN (-1, -8, -15, -22) THEN 'absentee'
        WHEN gap < -22 THEN 'lapsed'
        ELSE 'not_due' END AS reason
    FROM patients
)
GROUP BY site, reason
