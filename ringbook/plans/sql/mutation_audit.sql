SELECT batch_id, op, count(*) AS expected, CASE op
    WHEN 'insert' THEN count(DISTINCT l.uuid) FILTER (c.uuid IS NULL)
    WHEN 'update' THEN count(c.uuid)
    ELSE count(DISTINCT c.uuid) END AS affected,
    affected = expected AS ok
FROM ledger_changes l LEFT JOIN calls c ON c.uuid = l.uuid
WHERE op IN ('insert', 'update', 'delete')
GROUP BY batch_id, op
