-- uses: calls=logged_calls settled_days
SELECT * EXCLUDE (seniority) FROM settled_days
