-- Bytes that are not UTF-8 give null here and a replacement character in the query.
SELECT event_id, event_ts,
       last(value ORDER BY place) FILTER (name = 'isActive') AS isActive,
       last(value ORDER BY place) FILTER (name = 'direction') AS direction,
       last(value ORDER BY place) FILTER (name = 'callerNumber') AS callerNumber,
       last(value ORDER BY place) FILTER (name = 'callSessionState') AS callSessionState,
       last(value ORDER BY place) FILTER (name = 'durationInSeconds') AS durationInSeconds
FROM (
    SELECT *, if(piece LIKE '%=%', split_part(piece, '=', 1), NULL) AS name, piece[length(name) + 2:] AS raw,
           if(regexp_full_match(raw, '([^%]|%[0-9A-Fa-f]{2})*'), try(url_decode(replace(raw, '+', ' '))), NULL)
               AS value
    FROM (
        SELECT event_id, event_ts, unnest(pieces) AS piece, generate_subscripts(pieces, 1) AS place
        FROM (SELECT *, string_split(coalesce(body, ''), '&') AS pieces FROM requests WHERE method = 'POST')
    )
)
GROUP BY ALL
