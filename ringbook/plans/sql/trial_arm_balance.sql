-- uses: trial_arms
SELECT attribute, value, n_calls, n_control, (p - q) / nullif(sqrt((p * (1 - p) + q * (1 - q)) / 2), 0) AS std_difference
FROM (
    SELECT *, n_calls / nullif(sum(n_calls) OVER (PARTITION BY attribute), 0) AS p,
           n_control / nullif(sum(n_control) OVER (PARTITION BY attribute), 0) AS q
    FROM (
        SELECT attribute, value, count(*) FILTER (arm = 'calls') AS n_calls,
               count(*) FILTER (arm = 'control') AS n_control
        FROM (
            SELECT arm, unnest(['site', 'langpref', 'phoneowner', 'b_phoneconsent']) AS attribute,
                   unnest([string_split(site, '-')[1], langpref, phoneowner, b_phoneconsent::TEXT]) AS value
            FROM patients JOIN trial_arms USING (pid)
        )
        GROUP BY ALL
    )
)
