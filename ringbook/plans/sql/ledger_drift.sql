-- uses: ledger_catch_up
WITH cells AS (
    FROM (
        SELECT uuid, date, side, COLUMNS('curr_call|morning_.*|afternoon_.*')::TEXT
        FROM (SELECT *, 'old' AS side FROM calls UNION ALL BY NAME SELECT *, 'new' AS side FROM ledger_catch_up)
    ) UNPIVOT (value FOR column_name IN (COLUMNS('curr_call|morning_.*|afternoon_.*')))
), pairs AS (
    SELECT uuid, date, column_name, max(value) FILTER (side = 'old') AS was, max(value) FILTER (side = 'new') AS now
    FROM cells GROUP BY ALL
)
SELECT date, column_name, count(*) - count(was) AS n_filled, count(was) AS n_overwritten
FROM pairs WHERE was IS DISTINCT FROM now GROUP BY ALL
