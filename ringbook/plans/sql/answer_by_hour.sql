-- uses: call_events caller_validity
SELECT isodow(date)::INT AS weekday, hour(event_ts + INTERVAL 1 HOUR)::INT AS hour, phone_type,
       count(*) AS n_ends, count(*) FILTER (state = 'NotAnswered') AS n_unanswered,
       count(*) FILTER (state = 'Completed') AS n_completed, n_completed / n_ends AS completion_rate
FROM call_events JOIN caller_validity USING (date, phone)
WHERE NOT active AND NOT inbound AND valid
GROUP BY 1, 2, 3
