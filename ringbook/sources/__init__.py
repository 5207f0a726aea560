"""I/O for input folders, stored tables, databases, SQL statements and recordings."""
