-- uses: described_calls
SELECT phone, min(date) AS first_date, max(date) AS last_date, count(*) AS n_days, max(date) = max(latest) AS ongoing
FROM (
    SELECT *, max(date) OVER (PARTITION BY phone) AS latest,
           row_number() OVER (PARTITION BY phone ORDER BY date)
           - row_number() OVER (PARTITION BY phone, reached ORDER BY date) AS run
    FROM (
        SELECT phone, date, bool_or(completed) AS reached FROM described_calls WHERE actual_call AND ended
        GROUP BY ALL
    )
)
WHERE NOT reached
GROUP BY phone, run
HAVING n_days >= 3
