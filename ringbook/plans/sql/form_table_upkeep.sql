-- Only the forms that were appended first get the corrected week; the others are inserted as they came.
-- uses: typed_answers
WITH forms AS (
    SELECT pid, max(value) FILTER (db_name = 'uuid') AS uuid,
           (max(value) FILTER (db_name = 'enr_week'))::SMALLINT AS given_week,
           (max(value) FILTER (db_name = 'enr_date'))::DATE AS enr_date,
           (max(value) FILTER (db_name = 'submitted_at'))::TIMESTAMP AS submitted_at,
           count(value) FILTER (db_name <> 'enr_week') AS n_others
    FROM typed_answers GROUP BY pid
), keyed AS (
    SELECT *, floor((enr_date - DATE '2023-05-29') / 7) + 1 AS week FROM forms
    QUALIFY uuid IS NOT NULL AND count(*) OVER (PARTITION BY uuid) = 1
)
SELECT uuid, pid,
       if(submitted_at < DATE '2024-01-01' AND enr_date IS NOT NULL, if(week BETWEEN 1 AND 59, week, NULL), given_week)
           ::SMALLINT AS enr_week,
       enr_date, submitted_at, n_others + (enr_week IS NOT NULL)::BIGINT AS n_filled
FROM keyed WHERE pid IN (SELECT pid FROM patients)
