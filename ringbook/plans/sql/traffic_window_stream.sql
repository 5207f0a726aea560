-- uses: call_events callback_lookup
SELECT time_bucket(INTERVAL 15 MINUTE, event_ts) AS window_start,
       count(*) FILTER (active AND NOT inbound AND n_matches = 1) AS n_played,
       count(*) FILTER (active AND inbound) AS n_inbound,
       count(*) FILTER (active AND NOT inbound AND n_matches = 0) AS n_unknown,
       count(*) FILTER (active AND NOT inbound AND n_matches > 1) AS n_ambiguous,
       count(*) FILTER (NOT active AND n_matches > 0) AS n_ended,
       count(*) FILTER (NOT active AND n_matches = 0) AS n_unmatched
FROM call_events JOIN callback_lookup USING (event_id)
GROUP BY 1
