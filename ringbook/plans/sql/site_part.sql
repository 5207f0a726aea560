-- uses: message_parts
SELECT site, language, heard_site AS part, count(*) AS n_rows FROM message_parts GROUP BY ALL
