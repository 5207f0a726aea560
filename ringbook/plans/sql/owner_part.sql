-- uses: message_parts
SELECT phone_type, heard_owner AS part, count(*) AS n_rows FROM message_parts GROUP BY ALL
