SELECT change_id, batch_id, uuid, pid, date, call_type, site, language, actual_call, morning_answer, phone,
       curr_call, phone_type,
       (uuid || pid || date || call_type || site || language || actual_call || morning_answer || phone
        || curr_call || phone_type) IS NOT NULL AS complete
FROM ledger_changes WHERE op = 'insert'
