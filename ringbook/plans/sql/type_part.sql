-- uses: message_parts
SELECT call_type, heard_type AS part, count(*) AS n_rows FROM message_parts GROUP BY ALL
