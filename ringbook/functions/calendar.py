"""Expressions for local dates, intervals and programme weeks, all independent of the session time zone."""

from collections.abc import Iterable
from datetime import date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_add,
    datediff,
    expr,
    floor,
    lit,
    when,
)

from ringbook import programme
from ringbook.schemas import TIMESTAMP_NTZ

# A programme week ends on Sunday at 23:59:59 local time, inclusive.
_WEEK_END_OFFSET = timedelta(seconds=1)


def timestamp_ntz_lit(value: datetime) -> Column:
    """Return a timestamp literal without a time zone."""
    return lit(value.isoformat(" ")).cast(TIMESTAMP_NTZ)


def to_local_time(ts: Column) -> Column:
    """Convert a UTC timestamp to the programme's local time."""
    return ts + lit(programme.LOCAL_UTC_OFFSET)


def local_date(ts: Column) -> Column:
    """Convert a UTC timestamp to the programme's local date."""
    return to_local_time(ts).cast("date")


def is_on_local_date(ts: Column, day: date) -> Column:
    """Express ``local_date(ts) == day`` as a range filter to allow Parquet predicate pushdown."""
    start = datetime.combine(day, time.min) - programme.LOCAL_UTC_OFFSET
    return (ts >= timestamp_ntz_lit(start)) & (
        ts < timestamp_ntz_lit(start + timedelta(days=1))
    )


def is_on_dates(dates: Iterable[date]) -> Column:
    """True if ``date`` is in ``dates``. Parsing one SQL IN list is much faster than building a literal per date."""
    date_literals = ", ".join(f"DATE '{day.isoformat()}'" for day in dates)
    return expr(f"date IN ({date_literals})" if date_literals else "false")


def count_whole_units(interval: Column, unit: timedelta) -> Column:
    """Return the integer division of a day-time interval by ``unit``."""
    return call_function("div", interval, lit(unit))


def time_bucket(ts: Column, width: timedelta) -> Column:
    """Return the index of the clock-aligned tumbling window containing ``ts``. Adjacent windows differ by one."""
    return count_whole_units(ts - timestamp_ntz_lit(datetime.min), width)


def week_of_date(day: Column) -> Column:
    """Return the programme week of a local date. Dates before the programme start give zero or less."""
    return (floor(datediff(day, lit(programme.FIRST_MONDAY)) / 7) + 1).cast("int")


def week_of_instant(ts: Column) -> Column:
    """Return the programme week containing ``ts``, with an exclusive start and an inclusive end."""
    return week_of_date(local_date(ts + lit(_WEEK_END_OFFSET - timedelta.resolution)))


def week_start(week: Column) -> Column:
    """Return the exclusive start of ``week``: the UTC timestamp at which the previous week ends."""
    first_week_start = (
        datetime.combine(programme.FIRST_MONDAY, time.min)
        - programme.LOCAL_UTC_OFFSET
        - _WEEK_END_OFFSET
    )
    return timestamp_ntz_lit(first_week_start) + lit(timedelta(weeks=1)) * (week - 1)


def monday_of_week(week: Column) -> Column:
    """Return the clinic Monday of a programme week, or null if the week is out of range."""
    monday = date_add(lit(programme.FIRST_MONDAY), (7 * (week - 1)).cast("int"))
    return when(week.between(1, programme.MONDAY_COUNT), monday)
