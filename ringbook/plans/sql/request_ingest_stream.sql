SELECT (event_ts + INTERVAL 1 HOUR)::DATE AS date, CASE
    WHEN method <> 'POST' THEN 'not_post'
    WHEN coalesce(body, '') = '' THEN 'no_body'
    WHEN regexp_full_match(caller, 'callerNumber=([^%]|%[0-9A-Fa-f]{2})+') THEN 'stored'
    ELSE 'no_caller' END AS disposition,
    count(*) AS n_events, min(event_ts) AS first_ts, max(event_ts) AS last_ts
FROM (
    SELECT DISTINCT *, [piece FOR piece IN string_split(body, '&') IF piece LIKE 'callerNumber=%'][-1] AS caller
    FROM requests
)
GROUP BY 1, 2
