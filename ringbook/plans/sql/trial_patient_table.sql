-- uses: described_calls trial_arms
SELECT pid, arm, string_split(site, '-')[1] AS site, status,
       (SELECT max(enr_week) FROM enrollments e WHERE e.pid = p.pid) AS enr_week,
       coalesce(days, 0) AS n_days, coalesce(missed, 0) AS n_missed, coalesce(reached, 0) AS n_reached,
       first_call, last_call
FROM patients p LEFT JOIN trial_arms USING (pid)
LEFT JOIN (
    SELECT pid, count(DISTINCT date) AS days, count(DISTINCT date) FILTER (call_type = 'drop') AS missed,
           count(DISTINCT date) FILTER (got_through) AS reached, min(date) AS first_call, max(date) AS last_call
    FROM (
        SELECT *, bool_or(actual_call AND completed) OVER (PARTITION BY date, phone) AS got_through
        FROM described_calls
    )
    GROUP BY pid
) USING (pid)
