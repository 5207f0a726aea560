SELECT uuid, date, pid || '_' || uuid AS entry FROM calls
WHERE uuid IN (SELECT uuid FROM ledger_changes WHERE op = 'delete')
