-- uses: eligible_patients call_type
SELECT date, site, call_type, count(*) AS n_patients, count(*) FILTER (place = 1) AS n_dialled
FROM (
    SELECT *, row_number() OVER (PARTITION BY date, phone ORDER BY call_type, pid) AS place
    FROM (
        SELECT pid, phone, nvdate - gap AS date, string_split(site, '-')[1] AS site,
               min(if(gap IN (-1, -8, -15, -22), 'drop', coalesce(t.call_type, 'wk4'))) AS call_type
        FROM (SELECT *, unnest([1, -6, -13, -20, -1, -8, -15, -22]) AS gap FROM eligible_patients)
        LEFT JOIN call_type t USING (pid)
        GROUP BY ALL
    )
    WHERE date BETWEEN DATE '2024-01-15' AND DATE '2024-01-21'
)
GROUP BY ALL
