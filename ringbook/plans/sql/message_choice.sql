-- uses: resolve_asset
SELECT r.* FROM resolve_asset r JOIN calls USING (uuid)
WHERE actual_call AND morning_audio_file_name IS NULL AND afternoon_audio_file_name IS NULL
