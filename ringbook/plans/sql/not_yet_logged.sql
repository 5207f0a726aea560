-- uses: flag_actual_call
SELECT * EXCLUDE (actual_call) FROM flag_actual_call ANTI JOIN calls USING (pid, date)
