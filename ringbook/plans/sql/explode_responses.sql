-- uses: replies
SELECT batch_id, date, slot, (place - 1)::INT AS pos, entry ->> '$.phoneNumber' AS phone,
       entry ->> '$.status' AS status
FROM (SELECT batch_id, date, slot, unnest(entries) AS entry, generate_subscripts(entries, 1) AS place FROM replies)
