-- The four steps of each day. Among several matches, the lowest (seniority, uuid) gives the slot.
-- uses: call_events latest_acks caller_validity resolve_asset
WITH phased AS (
    SELECT e.*, coalesce(event_ts >= cutover_ts, false) AS late FROM call_events e LEFT JOIN runs USING (date)
), ends AS (
    SELECT *, state IS DISTINCT FROM 'NotAnswered' AS answer FROM phased WHERE NOT active
    QUALIFY row_number() OVER (PARTITION BY date, phone, late ORDER BY event_ts DESC, event_id DESC) = 1
), plays AS (
    SELECT DISTINCT uuid, late, audio_key, existed
    FROM phased JOIN caller_validity USING (date, phone) JOIN resolve_asset USING (uuid)
    WHERE active AND NOT inbound AND valid
), after_morning AS (
    SELECT c.* REPLACE (
        if(batch_id IS NULL, morning_at_queued, queued) AS morning_at_queued,
        if(batch_id IS NULL, morning_at_queue_status, queue_status) AS morning_at_queue_status,
        if(event_id IS NULL, morning_answer, answer) AS morning_answer,
        if(event_id IS NULL, morning_endstatus, state) AS morning_endstatus,
        if(event_id IS NULL, morning_duration, duration) AS morning_duration,
        if(event_id IS NULL, morning_endtime, event_ts) AS morning_endtime,
        coalesce(audio_key, morning_audio_file_name) AS morning_audio_file_name,
        coalesce(existed, morning_audio_file_existed) AS morning_audio_file_existed)
    FROM calls c
    LEFT JOIN (FROM latest_acks WHERE slot = 'morning') USING (date, phone)
    LEFT JOIN (FROM ends WHERE NOT late) USING (date, phone)
    LEFT JOIN (FROM plays WHERE NOT late) USING (uuid)
    WHERE actual_call
), after_switch AS (
    SELECT c.* EXCLUDE (retry) REPLACE (
        if(retry, 'afternoon', curr_call) AS curr_call,
        if(retry, queued, afternoon_at_queued) AS afternoon_at_queued,
        if(retry, queue_status, afternoon_at_queue_status) AS afternoon_at_queue_status)
    FROM (
        SELECT *, date IN (SELECT date FROM runs) AND afternoon_at_queued IS NULL
                  AND morning_endstatus IS DISTINCT FROM 'Completed' AS retry
        FROM after_morning
    ) c
    LEFT JOIN (FROM latest_acks WHERE slot = 'afternoon') USING (date, phone)
)
SELECT c.* EXCLUDE (am) REPLACE (
    if(am AND e.late, answer, morning_answer) AS morning_answer,
    if(am AND e.late, state, morning_endstatus) AS morning_endstatus,
    if(am AND e.late, duration, morning_duration) AS morning_duration,
    if(am AND e.late, event_ts, morning_endtime) AS morning_endtime,
    if(am AND p.late, audio_key, morning_audio_file_name) AS morning_audio_file_name,
    if(am AND p.late, existed, morning_audio_file_existed) AS morning_audio_file_existed,
    if(NOT am AND e.late, answer, afternoon_answer) AS afternoon_answer,
    if(NOT am AND e.late, state, afternoon_endstatus) AS afternoon_endstatus,
    if(NOT am AND e.late, duration, afternoon_duration) AS afternoon_duration,
    if(NOT am AND e.late, event_ts, afternoon_endtime) AS afternoon_endtime,
    if(NOT am AND p.late, audio_key, afternoon_audio_file_name) AS afternoon_audio_file_name,
    if(NOT am AND p.late, existed, afternoon_audio_file_existed) AS afternoon_audio_file_existed)
FROM (
    SELECT *, first(curr_call) OVER (PARTITION BY date, phone ORDER BY seniority, uuid) = 'morning' AS am
    FROM after_switch
) c
LEFT JOIN (FROM ends WHERE late) e USING (date, phone)
LEFT JOIN (FROM plays WHERE late) p USING (uuid)
UNION ALL BY NAME FROM calls WHERE NOT actual_call
