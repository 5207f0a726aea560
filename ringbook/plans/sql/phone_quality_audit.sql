SELECT site, quality, count(*) AS n_patients, count(*) FILTER (status = 'active') AS n_active,
       count(DISTINCT phone) AS n_phones
FROM (
    SELECT string_split(site, '-')[1] AS site, status, phone, ltrim(phone, '0') AS rest, CASE
        WHEN phone IS NULL THEN 'missing'
        WHEN rest = '' THEN 'empty'
        WHEN rest LIKE '+234%' OR rest LIKE '234%' THEN 'already_prefixed'
        WHEN NOT regexp_full_match(rest, '[0-9]+') THEN 'not_digits'
        ELSE 'ok' END AS quality
    FROM patients
)
GROUP BY ALL
