SELECT callSessionState, callSessionState IS DISTINCT FROM 'NotAnswered' AS answer, count(*) AS n_rows
FROM callbacks WHERE try_cast(isActive AS DOUBLE) IS DISTINCT FROM 1
GROUP BY ALL
