-- uses: described_calls
SELECT (3 - grouping(week) - grouping(site) - grouping(call_type))::INT AS level, week, site, call_type,
       count(*) AS n_calls, count(DISTINCT pid) AS n_patients, count(DISTINCT phone) AS n_phones,
       count(DISTINCT pid) FILTER (completed) AS n_reached,
       (sum(greatest(morning_duration, 0)) + sum(greatest(afternoon_duration, 0)))::DECIMAL(28, 3) AS seconds
FROM described_calls WHERE actual_call
GROUP BY ROLLUP (week, site, call_type)
HAVING n_calls > 0
