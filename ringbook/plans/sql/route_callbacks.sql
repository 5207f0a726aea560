-- uses: call_events callback_lookup resolve_asset
SELECT event_id, n_matches, CASE
    WHEN NOT active THEN if(n_matches > 0, 'end_recorded', 'end_unmatched')
    WHEN inbound THEN 'reject_inbound'
    WHEN n_matches = 0 THEN 'reject_unknown'
    WHEN n_matches > 1 THEN 'reject_ambiguous'
    WHEN existed THEN 'play'
    ELSE 'play_fallback' END AS route,
    if(route LIKE 'play%', r.played_key, NULL) AS played_key
FROM call_events JOIN callback_lookup USING (event_id) LEFT JOIN resolve_asset r USING (uuid)
