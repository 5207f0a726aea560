SELECT p.*, e.enr_week FROM patients p LEFT JOIN enrollments e USING (pid)
