-- uses: call_events
SELECT phone, min(event_ts) AS first_ts, max(event_ts) AS last_ts, count(*) AS n_rings
FROM (
    SELECT *, count(*) FILTER (event_ts > previous + INTERVAL 10 MINUTE)
              OVER (PARTITION BY phone ORDER BY event_ts, event_id) AS burst
    FROM (
        SELECT *, lag(event_ts) OVER (PARTITION BY phone ORDER BY event_ts, event_id) AS previous
        FROM call_events WHERE active AND inbound AND phone IS NOT NULL
    )
)
GROUP BY phone, burst
HAVING n_rings >= 3
