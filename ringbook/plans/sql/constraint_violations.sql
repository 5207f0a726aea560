WITH ledger AS (FROM calls UNION ALL BY NAME FROM ledger_changes WHERE op = 'insert')
SELECT 'calls' AS table_name, 'not_null' AS rule, column_name, n_violations
FROM (
    SELECT count(*) - count(COLUMNS(['uuid', 'pid', 'date', 'call_type', 'site', 'language', 'actual_call',
                                     'morning_answer', 'phone', 'curr_call', 'phone_type']))
    FROM ledger
) UNPIVOT (n_violations FOR column_name IN (COLUMNS(*)))
UNION ALL SELECT 'calls', 'primary_key', 'uuid', count(uuid) - count(DISTINCT uuid) FROM ledger
UNION ALL SELECT 'enrollments', 'not_null', 'pid', count(*) - count(pid) FROM enrollments
UNION ALL SELECT 'enrollments', 'primary_key', 'pid', count(pid) - count(DISTINCT pid) FROM enrollments
UNION ALL SELECT 'enrollments', 'unique', 'uuid', count(uuid) - count(DISTINCT uuid) FROM enrollments
