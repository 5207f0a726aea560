-- uses: call_events caller_validity resolve_asset
SELECT uuid, if(curr_call = 'morning', 'morning', 'afternoon') AS slot, audio_key AS audio_file_name,
       existed AS audio_file_existed
FROM caller_validity JOIN resolve_asset USING (uuid)
SEMI JOIN (FROM call_events WHERE active AND NOT inbound) USING (date, phone)
WHERE valid
