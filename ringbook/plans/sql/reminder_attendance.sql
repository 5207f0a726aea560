-- uses: described_calls
SELECT call_type, CASE WHEN completed THEN 'completed' WHEN ended THEN 'failed' ELSE 'unknown' END AS contact,
       count(*) AS n_reminders, count(*) FILTER (missed) AS n_missed, n_missed / n_reminders AS miss_rate
FROM (
    SELECT *, EXISTS (FROM calls m WHERE m.pid = r.pid AND m.call_type = 'drop' AND m.date = r.date + 2) AS missed
    FROM calls r WHERE call_type <> 'drop' AND date + 3 <= (SELECT max(date) FROM calls)
    QUALIFY uuid = min(uuid) OVER (PARTITION BY pid, date)
)
LEFT JOIN (
    SELECT date, phone, bool_or(completed) AS completed, bool_or(ended) AS ended
    FROM described_calls WHERE actual_call GROUP BY ALL
) USING (date, phone)
GROUP BY 1, 2
