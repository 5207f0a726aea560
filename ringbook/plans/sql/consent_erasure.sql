-- uses: requests=any_requests parse_callbacks
WITH withdrawn AS (
    SELECT pid FROM patients WHERE NOT b_phoneconsent
), private AS (
    SELECT phone
    FROM (
        SELECT pid, phone FROM calls WHERE phone <> 'erased'
        UNION ALL SELECT pid, '+234' || ltrim(phone, '0') FROM patients WHERE phone <> 'erased'
    )
    GROUP BY phone HAVING bool_and(pid IN (FROM withdrawn))
), bodies AS (
    SELECT *, if(json_valid(body), body, NULL) AS doc FROM responses
), sent AS (
    SELECT batch_id FROM (SELECT batch_id, unnest(numbers) AS phone FROM responses) SEMI JOIN private USING (phone)
), erased (table_name, row_id) AS (
    SELECT 'patients', pid FROM patients SEMI JOIN withdrawn USING (pid) WHERE phone <> 'erased'
    UNION ALL SELECT 'calls', uuid FROM calls SEMI JOIN withdrawn USING (pid) WHERE phone <> 'erased'
    UNION ALL SELECT DISTINCT 'callbacks', event_id::TEXT FROM callbacks WHERE callerNumber IN (FROM private)
    UNION ALL SELECT 'requests', event_id::TEXT FROM parse_callbacks WHERE callerNumber IN (FROM private)
    UNION ALL SELECT 'responses', batch_id::TEXT FROM sent
    UNION ALL SELECT 'responses', batch_id::TEXT
    FROM (SELECT batch_id, unnest(json_extract_string(doc, '$.entries[*].phoneNumber')) AS phone FROM bodies)
    SEMI JOIN private USING (phone)
    UNION ALL SELECT 'responses', batch_id::TEXT FROM bodies SEMI JOIN sent USING (batch_id)
    WHERE body IS NOT NULL AND json_type(doc) IS DISTINCT FROM 'OBJECT'
)
SELECT table_name, row_id, count(*) AS n_erased FROM erased GROUP BY ALL
