-- uses: audio_key
SELECT uuid, k.audio_key, file_name IS NOT NULL AS existed,
       if(existed, k.audio_key, 'other_hausa_kuri_wk1') AS played_key
FROM audio_key k LEFT JOIN audio_files ON file_name = k.audio_key || '.wav'
