SELECT uuid, rule, date
FROM (
    SELECT uuid, date, count(*) OVER (PARTITION BY pid, date) > 1 AS logged_twice,
           actual_call AND count(*) FILTER (actual_call) OVER number > 1 AS dialled_twice,
           NOT bool_or(actual_call) OVER number AS never_dialled,
           morning_answer <> (morning_endtime IS NOT NULL AND morning_endstatus IS DISTINCT FROM 'NotAnswered')
               AS answer_mismatch,
           curr_call = 'afternoon' AND (morning_endstatus = 'Completed' OR NOT actual_call) AS needless_retry,
           curr_call NOT IN ('morning', 'afternoon') AS unknown_slot,
           call_type NOT IN ('drop', 'wk1', 'wk2', 'wk3', 'wk4') AS unknown_type
    FROM calls WINDOW number AS (PARTITION BY phone, date)
) UNPIVOT (broken FOR rule IN (COLUMNS(* EXCLUDE (uuid, date))))
WHERE broken
