-- uses: call_events
SELECT phone, count(*) AS n_ends, max(event_ts) AS last_ts, last(state ORDER BY place) AS last_state,
       max(event_ts) FILTER (state = 'Completed') AS last_completed_ts,
       count(*) - coalesce(max(place) FILTER (state = 'Completed'), 0) AS n_failed_since
FROM (
    SELECT *, row_number() OVER (PARTITION BY phone ORDER BY event_ts, event_id) AS place
    FROM call_events WHERE NOT active AND NOT inbound AND phone IS NOT NULL
)
GROUP BY phone
