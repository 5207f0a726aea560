SELECT pid, breach, n_logged, n_dialled, last_date
FROM (
    SELECT pid, count(*) AS n_logged, count(*) FILTER (actual_call) AS n_dialled, max(date) AS last_date,
           NOT EXISTS (FROM patients p WHERE p.pid = c.pid) AS unknown_patient,
           EXISTS (FROM patients p WHERE p.pid = c.pid AND b_phoneconsent IS NOT TRUE) AS no_consent,
           NOT EXISTS (FROM assignments a WHERE a.pid = c.pid AND receivecalls) AS not_in_call_arm,
           (SELECT count(DISTINCT receivecalls) FROM assignments a WHERE a.pid = c.pid) = 2 AS both_arms
    FROM calls c GROUP BY pid
) UNPIVOT (applies FOR breach IN (unknown_patient, no_consent, not_in_call_arm, both_arms))
WHERE applies
