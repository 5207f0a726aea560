SELECT date, count(*) AS n_rows, count(DISTINCT pid) AS n_patients, count(*) FILTER (actual_call) AS n_actual,
       count(note) AS n_notes,
       (coalesce(sum(morning_duration), 0) + coalesce(sum(afternoon_duration), 0))::DECIMAL(28, 3) AS seconds,
       greatest(max(morning_endtime), max(afternoon_endtime)) AS last_end
FROM calls GROUP BY date
