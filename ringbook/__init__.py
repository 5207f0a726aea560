"""Plan, record and analyse reminder-call campaigns with PySpark.

A treatment programme phones carers before weekly visits and after missed ones: once in the morning, and
again in the afternoon if that failed. The call ledger has one row per patient per day.
"""

__version__ = "0.1.0"
