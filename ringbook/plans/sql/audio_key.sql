-- uses: message_parts
SELECT uuid, concat_ws('_', heard_owner, heard_language, heard_site, heard_type) AS audio_key FROM message_parts
