SELECT * FROM patients p WHERE EXISTS (FROM assignments a WHERE a.pid = p.pid AND a.receivecalls)
