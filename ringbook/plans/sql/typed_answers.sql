-- Each declared column of each form that breaks no key: its trimmed text t, and its typed value as text.
WITH kept AS (
    FROM (SELECT DISTINCT * FROM enrollments)
    QUALIFY pid IS NOT NULL AND count(*) OVER (PARTITION BY pid) = 1
        AND (uuid IS NULL OR count(*) OVER (PARTITION BY uuid) = 1)
), answers AS (
    SELECT pid, unnest(['pid', 'enr_week', 'uuid', 'form']) AS db_name, unnest([pid, enr_week::TEXT, uuid, form]) AS raw
    FROM kept
    UNION ALL
    SELECT pid, key, value
    FROM (SELECT pid, unnest(map_entries(try(form::JSON::MAP(TEXT, TEXT))), recursive := true) FROM kept)
    WHERE key NOT IN ('pid', 'enr_week', 'uuid', 'form')
)
SELECT pid, position, db_name, dtype, trim(raw, ' ') AS t, CASE
    WHEN dtype = 'text' THEN raw
    WHEN dtype = 'uuid' AND regexp_full_match(t, '(?i)[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}') THEN lower(t)
    WHEN dtype = 'smallint' AND regexp_full_match(t, '[+-]?\d+') THEN try_cast(t AS SMALLINT)::TEXT
    WHEN dtype = 'integer' AND regexp_full_match(t, '[+-]?\d+') THEN try_cast(t AS INTEGER)::TEXT
    WHEN dtype = 'numeric' AND regexp_full_match(t, '[+-]?(\d+\.?\d*|\.\d+)') THEN try_cast(t AS DECIMAL(18, 3))::TEXT
    WHEN dtype = 'boolean' AND lower(t) IN ('true', 'false') THEN lower(t)
    WHEN dtype = 'date' AND try_cast(t AS DATE)::TEXT = t AND length(t) = 10 THEN t
    WHEN dtype = 'timestamp' AND try_cast(t AS TIMESTAMP)::TEXT = t AND length(t) = 19 THEN t
    END AS value
FROM data_dictionary LEFT JOIN answers USING (db_name)
