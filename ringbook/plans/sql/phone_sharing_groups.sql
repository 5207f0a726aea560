-- Each phone's holders are linked to the smallest of them, and small pids spread along those links.
-- uses: phone_holdings trial_arms
WITH RECURSIVE stars AS (
    SELECT pid AS a, min(pid) OVER (PARTITION BY phone) AS b FROM phone_holdings
), links AS (
    FROM stars UNION SELECT b, a FROM stars
), spread(pid, label) AS (
    SELECT pid, pid FROM (SELECT pid FROM patients UNION SELECT pid FROM calls)
    WHERE pid NOT IN (SELECT a FROM links WHERE b < a)
    UNION
    SELECT b, label FROM spread JOIN links ON a = pid WHERE label < b
)
SELECT pid, group_id, count(*) OVER members AS n_members,
       coalesce(min(arm) OVER members <> max(arm) OVER members, false) AS mixed_arms
FROM (SELECT pid, min(label) AS group_id FROM spread GROUP BY pid) LEFT JOIN trial_arms USING (pid)
WINDOW members AS (PARTITION BY group_id)
