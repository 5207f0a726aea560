SELECT *, product(1 - n_missed / n_at_risk) OVER (PARTITION BY site ORDER BY days) AS survival
FROM (
    SELECT site, (coalesce(miss, latest) - start)::INT AS days,
           (sum(count(*)) OVER (PARTITION BY site ORDER BY days DESC))::BIGINT AS n_at_risk,
           count(miss) AS n_missed, count(*) - count(miss) AS n_censored
    FROM (
        SELECT first(site ORDER BY date, uuid) AS site, min(date) AS start, max(date) AS latest,
               min(date) FILTER (call_type = 'drop') AS miss
        FROM calls GROUP BY pid
    )
    WHERE miss IS DISTINCT FROM start
    GROUP BY 1, 2
)
