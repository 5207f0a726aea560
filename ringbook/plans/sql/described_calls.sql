-- Each ledger row with its programme week, and whether either attempt got through or ended at all.
SELECT *, (1 + floor((date - DATE '2023-05-29') / 7))::INT AS week,
       coalesce('Completed' IN (morning_endstatus, afternoon_endstatus), false) AS completed,
       coalesce(morning_endstatus, afternoon_endstatus) IS NOT NULL AS ended
FROM calls
