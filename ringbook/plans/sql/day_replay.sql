-- uses: calls=planned_day settled_days
SELECT * EXCLUDE (seniority) FROM settled_days
