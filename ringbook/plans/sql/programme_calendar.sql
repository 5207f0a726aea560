SELECT (n + 1)::INT AS week, TIMESTAMP '2023-05-28 22:59:59' + n * INTERVAL 7 DAY AS start_ts,
       start_ts + INTERVAL 7 DAY AS end_ts, if(n < 58, DATE '2023-05-29' + 7 * n::INT, NULL) AS monday
FROM range(59) AS weeks(n)
