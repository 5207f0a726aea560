SELECT site, string_split(site, '-')[1] AS prefix, count(*) AS n_rows FROM patients GROUP BY ALL
