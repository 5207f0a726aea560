SELECT pid, if(bool_or(receivecalls), 'calls', 'control') AS arm
FROM assignments WHERE receivecalls IS NOT NULL GROUP BY pid
