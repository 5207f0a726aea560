-- uses: message_parts
SELECT concat_ws('_', heard_owner, heard_language, heard_site, heard_type) AS audio_key,
       audio_key || '.wav' IN (SELECT file_name FROM audio_files) AS existed,
       coalesce(n, 0) AS n_calls, coalesce(pids, 0) AS n_patients, coalesce(defaulted, 0) AS n_defaulted, last_date
FROM (
    SELECT *, unnest(['drop', 'wk1', 'wk2', 'wk3', 'wk4']) AS heard_type
    FROM (
        SELECT *, unnest(['kuri', 'kurjale', 'jalingo', 'sangaru']) AS heard_site
        FROM (
            SELECT *, unnest(['hausa', 'fulfulde']) AS heard_language
            FROM (SELECT unnest(['own', 'other']) AS heard_owner)
        )
    )
)
NATURAL LEFT JOIN (
    SELECT heard_owner, heard_language, heard_site, heard_type, count(*) AS n, count(DISTINCT pid) AS pids,
           count(*) FILTER ((heard_owner, heard_language, heard_site, heard_type)
                            <> (phone_type, language, site, call_type)) AS defaulted,
           max(date) AS last_date
    FROM message_parts WHERE actual_call GROUP BY ALL
)
