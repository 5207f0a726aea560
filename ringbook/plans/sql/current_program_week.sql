SELECT pid, enr_week, (FROM program_week) AS current_week, (FROM program_week) - enr_week AS weeks_enrolled
FROM enrollments
