-- uses: trial_arms
SELECT if(grouping(site) = 1, 'all', 'site') AS scope, site,
       count(*) FILTER (arm = 'calls') AS n_calls, count(*) FILTER (arm = 'control') AS n_control,
       avg(lost) FILTER (arm = 'calls') AS rate_calls, avg(lost) FILTER (arm = 'control') AS rate_control,
       rate_calls - rate_control AS difference,
       sqrt(rate_calls * (1 - rate_calls) / n_calls + rate_control * (1 - rate_control) / n_control) AS std_error
FROM (
    SELECT string_split(site, '-')[1] AS site, arm, (status = 'dropout')::INT AS lost
    FROM patients JOIN trial_arms USING (pid) WHERE status IN ('dropout', 'discharged')
)
GROUP BY ROLLUP (site)
