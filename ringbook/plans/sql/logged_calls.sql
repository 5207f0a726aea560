SELECT *, 0 AS seniority FROM calls
