-- uses: record_audio record_outcomes
SELECT c.* REPLACE (
    if(o.slot = 'morning', answer, morning_answer) AS morning_answer,
    if(o.slot = 'morning', endstatus, morning_endstatus) AS morning_endstatus,
    if(o.slot = 'morning', duration, morning_duration) AS morning_duration,
    if(o.slot = 'morning', endtime, morning_endtime) AS morning_endtime,
    if(a.slot = 'morning', audio_file_name, morning_audio_file_name) AS morning_audio_file_name,
    if(a.slot = 'morning', audio_file_existed, morning_audio_file_existed) AS morning_audio_file_existed,
    if(o.slot = 'afternoon', answer, afternoon_answer) AS afternoon_answer,
    if(o.slot = 'afternoon', endstatus, afternoon_endstatus) AS afternoon_endstatus,
    if(o.slot = 'afternoon', duration, afternoon_duration) AS afternoon_duration,
    if(o.slot = 'afternoon', endtime, afternoon_endtime) AS afternoon_endtime,
    if(a.slot = 'afternoon', audio_file_name, afternoon_audio_file_name) AS afternoon_audio_file_name,
    if(a.slot = 'afternoon', audio_file_existed, afternoon_audio_file_existed) AS afternoon_audio_file_existed)
FROM calls c LEFT JOIN record_outcomes o USING (uuid) LEFT JOIN record_audio a USING (uuid)
