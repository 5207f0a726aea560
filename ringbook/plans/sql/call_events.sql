-- Each logged event once, with its fields read.
SELECT DISTINCT event_id, event_ts, (event_ts + INTERVAL 1 HOUR)::DATE AS date, callerNumber AS phone,
       try_cast(isActive AS DOUBLE) IS NOT DISTINCT FROM 1 AS active, direction,
       direction IS NOT DISTINCT FROM 'inbound' AS inbound, callSessionState AS state,
       try_cast(durationInSeconds AS DECIMAL(18, 3)) AS duration
FROM callbacks
