-- The web log as if every request had been posted.
SELECT * REPLACE ('POST' AS method) FROM requests
