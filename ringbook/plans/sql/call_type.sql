-- uses: current_program_week
SELECT pid, enr_week, 'wk' || if(weeks_enrolled IN (1, 2, 3), weeks_enrolled, 4) AS call_type
FROM current_program_week
