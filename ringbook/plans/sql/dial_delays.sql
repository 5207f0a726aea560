-- uses: call_events
WITH sent AS (
    SELECT date, slot, phone, min(sent_ts) AS sent_ts
    FROM (SELECT date, slot, sent_ts, unnest(numbers) AS phone FROM responses)
    WHERE phone IS NOT NULL AND slot IN ('morning', 'afternoon') GROUP BY ALL
), heard AS (
    SELECT date, slot, phone, (epoch_us(event_ts) - epoch_us(sent_ts)) // 1000000 AS seconds
    FROM call_events JOIN sent USING (date, phone) WHERE NOT inbound AND event_ts >= sent_ts
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY slot = 'morning') = 1
)
SELECT date, slot, count(*) AS n_numbers, count(seconds) AS n_heard, avg(seconds) AS mean_seconds,
       max(seconds) AS max_seconds
FROM sent LEFT JOIN (SELECT date, slot, phone, min(seconds) AS seconds FROM heard GROUP BY ALL) USING (date, slot, phone)
GROUP BY ALL
