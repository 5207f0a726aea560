-- Each response with the status of a bulk failure, or else its entries.
SELECT * EXCLUDE (doc, message), if(bulk_status IS NULL, json_extract(doc, '$.entries[*]'), NULL) AS entries
FROM (
    SELECT *, CASE
        WHEN client_error IS NOT NULL THEN 'BULK ERROR (from client) - ' || client_error
        WHEN message IS NULL OR message = 'None' AND json_type(doc, '$.entries') IS DISTINCT FROM 'ARRAY'
            THEN 'BULK ERROR (from client) - malformed response'
        WHEN message <> 'None' THEN 'BULK ERROR (from API) - ' || message END AS bulk_status
    FROM (
        SELECT *, if(json_type(doc, '$.errorMessage') = 'VARCHAR', doc ->> '$.errorMessage', NULL) AS message
        FROM (SELECT *, if(json_valid(body), body, NULL) AS doc FROM responses)
    )
)
