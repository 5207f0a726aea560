-- uses: ledger_merge table_scan ledger_catch_up
WITH compared AS (
    SELECT uuid, to_json(p) AS pulled, to_json(w) AS written, to_json(m) AS found
    FROM table_scan p JOIN ledger_catch_up w USING (uuid) JOIN ledger_merge m USING (uuid)
    WHERE p.date >= DATE '2023-12-18'
), changes AS (
    SELECT uuid, list(name) AS names, count(*) AS n_written,
           count(*) FILTER ((found -> name) NOT IN ((pulled -> name), (written -> name))) AS n_conflicts
    FROM (SELECT *, unnest(json_keys(pulled)) AS name FROM compared)
    WHERE (pulled -> name) <> (written -> name)
    GROUP BY uuid
)
SELECT m.* REPLACE (
    if('curr_call' IN names, w.curr_call, m.curr_call) AS curr_call,
    if('morning_at_queued' IN names, w.morning_at_queued, m.morning_at_queued) AS morning_at_queued,
    if('morning_at_queue_status' IN names, w.morning_at_queue_status, m.morning_at_queue_status)
        AS morning_at_queue_status,
    if('morning_answer' IN names, w.morning_answer, m.morning_answer) AS morning_answer,
    if('morning_endstatus' IN names, w.morning_endstatus, m.morning_endstatus) AS morning_endstatus,
    if('morning_duration' IN names, w.morning_duration, m.morning_duration) AS morning_duration,
    if('morning_endtime' IN names, w.morning_endtime, m.morning_endtime) AS morning_endtime,
    if('morning_audio_file_name' IN names, w.morning_audio_file_name, m.morning_audio_file_name)
        AS morning_audio_file_name,
    if('morning_audio_file_existed' IN names, w.morning_audio_file_existed, m.morning_audio_file_existed)
        AS morning_audio_file_existed,
    if('afternoon_at_queued' IN names, w.afternoon_at_queued, m.afternoon_at_queued) AS afternoon_at_queued,
    if('afternoon_at_queue_status' IN names, w.afternoon_at_queue_status, m.afternoon_at_queue_status)
        AS afternoon_at_queue_status,
    if('afternoon_answer' IN names, w.afternoon_answer, m.afternoon_answer) AS afternoon_answer,
    if('afternoon_endstatus' IN names, w.afternoon_endstatus, m.afternoon_endstatus) AS afternoon_endstatus,
    if('afternoon_duration' IN names, w.afternoon_duration, m.afternoon_duration) AS afternoon_duration,
    if('afternoon_endtime' IN names, w.afternoon_endtime, m.afternoon_endtime) AS afternoon_endtime,
    if('afternoon_audio_file_name' IN names, w.afternoon_audio_file_name, m.afternoon_audio_file_name)
        AS afternoon_audio_file_name,
    if('afternoon_audio_file_existed' IN names, w.afternoon_audio_file_existed, m.afternoon_audio_file_existed)
        AS afternoon_audio_file_existed),
    coalesce(n_written, 0) AS n_written, coalesce(n_conflicts, 0) AS n_conflicts
FROM ledger_merge m LEFT JOIN changes USING (uuid) LEFT JOIN ledger_catch_up w USING (uuid)
