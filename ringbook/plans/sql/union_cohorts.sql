-- uses: reminder_cohort absentee_cohort
FROM reminder_cohort UNION ALL FROM absentee_cohort
