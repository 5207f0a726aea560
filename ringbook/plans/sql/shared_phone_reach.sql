-- uses: described_calls
SELECT r.uuid, r.pid, count(c.uuid) AS n_carriers, min(c.uuid) AS carrier_uuid,
       arg_min(c.call_type = r.call_type, c.uuid) AS same_message, coalesce(bool_or(completed), false) AS reached
FROM calls r LEFT JOIN (FROM described_calls WHERE actual_call) c USING (date, phone)
WHERE NOT r.actual_call
GROUP BY r.uuid, r.pid
