SELECT pid, min(date) AS valid_from, lead(min(date)) OVER (PARTITION BY pid ORDER BY min(date)) AS valid_to,
       phone, phone_type, language, site, count(*) AS n_days
FROM (
    SELECT *, row_number() OVER (PARTITION BY pid ORDER BY date)
              - row_number() OVER (PARTITION BY pid, phone, phone_type, language, site ORDER BY date) AS run
    FROM (FROM calls QUALIFY uuid = min(uuid) OVER (PARTITION BY pid, date))
)
GROUP BY pid, phone, phone_type, language, site, run
