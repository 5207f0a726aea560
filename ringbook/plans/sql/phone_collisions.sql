SELECT '+234' || ltrim(phone, '0') AS number, count(DISTINCT phone) AS n_spellings, count(*) AS n_patients,
       count(*) FILTER (status = 'active') AS n_active,
       first(phone ORDER BY n_typed DESC, length(phone)) AS usual_spelling
FROM (SELECT *, count(*) OVER (PARTITION BY phone) AS n_typed FROM patients WHERE phone IS NOT NULL)
GROUP BY number
HAVING n_spellings > 1
