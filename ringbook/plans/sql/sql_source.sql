-- uses: retry_candidates
SELECT * EXCLUDE (date) FROM retry_candidates WHERE date = DATE '2024-01-14'
