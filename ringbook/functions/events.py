"""Expressions over the provider's call events, whose fields all arrive as strings."""

from pyspark.sql import Column
from pyspark.sql.functions import col, struct, when

from ringbook import programme
from ringbook.functions.calendar import local_date
from ringbook.functions.text import parse_number
from ringbook.schemas import SECONDS

# Deduplication key. The timestamp distinguishes events from separate logs whose ids both start at 1.
EVENT_KEY = ["event_id", "event_ts"]


def is_connect() -> Column:
    """True for a connect event, where ``isActive`` parses as the number 1. Never null."""
    flag = col("isActive")
    parses_as_one = parse_number(flag, "double").eqNullSafe(1.0)
    return when(flag == "1", True).when(flag == "0", False).otherwise(parses_as_one)


def is_end() -> Column:
    """True for an end event, which is any event that is not a connect."""
    return ~is_connect()


def is_inbound() -> Column:
    """True for an inbound call. Never null."""
    return col("direction").eqNullSafe(programme.INBOUND)


def event_date() -> Column:
    """Return the local date on which the event arrived."""
    return local_date(col("event_ts"))


def event_sort_key(*values: Column | str) -> Column:
    """Return a struct that orders events by timestamp and id, with ``values`` as trailing fields."""
    return struct("event_ts", "event_id", *values)


def answered(state: Column) -> Column:
    """True unless the provider reports the call as not answered. A null state counts as answered."""
    return ~state.eqNullSafe(programme.NOT_ANSWERED)


def outcome_struct() -> Column:
    """Return the outcome fields an end event writes to a ledger slot, as a struct whose max is the latest event."""
    state = col("callSessionState")
    return event_sort_key(
        answered(state).alias("answer"),
        state.alias("endstatus"),
        parse_number(col("durationInSeconds"), SECONDS).alias("duration"),
        col("event_ts").alias("endtime"),
    )
