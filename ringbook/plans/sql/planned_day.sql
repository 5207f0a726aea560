-- uses: logged_calls morning_plan
FROM logged_calls WHERE date = DATE '2024-01-15'
UNION ALL BY NAME
SELECT *, 1 AS seniority FROM morning_plan WHERE site IS NOT NULL AND language IS NOT NULL AND phone_type IS NOT NULL
