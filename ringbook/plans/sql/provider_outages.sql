-- uses: replies
SELECT min(start) AS start_ts, max(start) + INTERVAL 10 MINUTE AS end_ts, sum(n)::BIGINT AS n_batches,
       sum(failed)::BIGINT AS n_failed, sum(numbers_hit)::BIGINT AS n_numbers
FROM (
    SELECT *, start - row_number() OVER (ORDER BY start) * INTERVAL 10 MINUTE AS outage
    FROM (
        SELECT time_bucket(INTERVAL 10 MINUTE, sent_ts) AS start, count(*) AS n, count(bulk_status) AS failed,
               sum(len(numbers)) FILTER (bulk_status IS NOT NULL) AS numbers_hit
        FROM replies GROUP BY ALL
    )
    WHERE failed > n / 2
)
GROUP BY outage
