"""Named queries: functions that take a SparkSession and a directory of input tables and return a DataFrame.

Queries never modify their inputs. Queries that run a job use a copy in a scratch store under the session's
shared directory and return the job's stored output. Each module covers one functional area.
"""
