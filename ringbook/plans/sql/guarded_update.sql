-- uses: retry_candidates
SELECT uuid, date, if(uuid IN (SELECT uuid FROM retry_candidates), 'afternoon', curr_call) AS curr_call FROM calls
