SELECT pid, episode, min(date) - 1 AS missed_visit, max(date) AS last_call, count(*) AS n_weeks,
       episode = max(episode) OVER (PARTITION BY pid) AS latest, status
FROM (
    SELECT *, (sum(if(gap = 7, 0, 1)) OVER (PARTITION BY pid ORDER BY date))::INT AS episode
    FROM (
        SELECT *, date - lag(date) OVER (PARTITION BY pid ORDER BY date) AS gap
        FROM (SELECT DISTINCT pid, date FROM calls WHERE call_type = 'drop')
    )
)
LEFT JOIN patients USING (pid)
GROUP BY pid, episode, status
