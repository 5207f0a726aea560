SELECT * EXCLUDE (note) FROM calls
