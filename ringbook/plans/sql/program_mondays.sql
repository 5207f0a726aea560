-- uses: programme_calendar
SELECT enr_week, monday, count(*) AS n_rows FROM enrollments LEFT JOIN programme_calendar ON week = enr_week
GROUP BY ALL
