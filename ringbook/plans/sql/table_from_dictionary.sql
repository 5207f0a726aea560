-- uses: typed_answers
SELECT position, db_name, dtype, count(value) AS n_filled, count(DISTINCT value) AS n_distinct,
       count(*) FILTER (value IS NULL AND t <> '') AS n_unreadable
FROM typed_answers GROUP BY ALL
