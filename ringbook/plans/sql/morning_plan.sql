-- uses: ledger_rows
SELECT * FROM ledger_rows ANTI JOIN calls USING (pid, date)
