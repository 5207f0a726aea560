-- uses: offered_inserts
SELECT batch_id, count(*) AS n_rows, count(*) FILTER (NOT complete) AS n_incomplete,
       count(*) FILTER (clashes) AS n_clashing, n_incomplete + n_clashing = 0 AS appended
FROM (
    SELECT *, uuid IN (SELECT uuid FROM calls)
              OR EXISTS (FROM offered_inserts o WHERE o.uuid = i.uuid AND o.change_id <> i.change_id) AS clashes
    FROM offered_inserts i
)
GROUP BY batch_id
