-- uses: call_events caller_validity
SELECT site, time_bucket(INTERVAL 15 MINUTE, event_ts) - back * INTERVAL 15 MINUTE AS window_start,
       count(*) AS n_ends, count(*) FILTER (state = 'NotAnswered') AS n_unanswered
FROM (SELECT *, unnest(range(4)) AS back FROM call_events WHERE NOT active AND NOT inbound)
JOIN caller_validity USING (date, phone)
GROUP BY 1, 2
HAVING n_ends >= 5 AND n_unanswered > n_ends / 2
