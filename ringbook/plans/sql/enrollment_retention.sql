-- uses: described_calls
SELECT enr_week, week::BIGINT - enr_week AS weeks_since,
       if(enr_week BETWEEN 1 AND 58, DATE '2023-05-29' + 7 * (enr_week - 1), NULL) AS monday, n_enrolled,
       count(DISTINCT pid) AS n_listed, count(DISTINCT pid) FILTER (call_type = 'drop') AS n_missed,
       n_listed / n_enrolled AS listed_share
FROM (
    SELECT pid, max(enr_week) AS enr_week, count(*) OVER (PARTITION BY max(enr_week)) AS n_enrolled
    FROM enrollments WHERE pid IS NOT NULL AND enr_week IS NOT NULL GROUP BY pid
)
JOIN described_calls USING (pid)
GROUP BY 1, 2, 3, 4
