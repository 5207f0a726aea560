-- uses: message_parts
SELECT language, heard_language AS part, count(*) AS n_rows FROM message_parts GROUP BY ALL
