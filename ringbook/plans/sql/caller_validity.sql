SELECT date, phone, count(*) OVER number AS n_calls, count(*) OVER number = 1 AS valid,
       uuid, site, language, call_type, curr_call, phone_type
FROM calls WHERE actual_call
WINDOW number AS (PARTITION BY date, phone)
QUALIFY uuid = min(uuid) OVER number
