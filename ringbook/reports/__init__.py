"""Read-only reports on the case tables, ledger and logs. Each takes DataFrames and returns a DataFrame."""
