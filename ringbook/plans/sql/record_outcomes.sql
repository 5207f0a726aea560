-- uses: record_outcome
SELECT uuid, slot, event_id, answer, endstatus, duration, endtime
FROM calls JOIN record_outcome USING (date, phone) WHERE actual_call
