"""Incrementally maintained tables over the call event stream. Monitors read the ledger but never write to it."""

from abc import abstractmethod
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date, timedelta
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    isnotnull,
    lit,
    max_by,
    sort_array,
    struct,
    when,
    window,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, StructType

from ringbook import schemas
from ringbook.functions.calendar import local_date, is_on_dates, time_bucket
from ringbook.functions.events import (
    EVENT_KEY,
    answered,
    event_sort_key,
    is_connect,
    is_end,
    is_inbound,
)
from ringbook.functions.ledger import CALL_KEY
from ringbook.functions.logic import holds
from ringbook.operators import routing
from ringbook.operators.joins import lookup_join
from ringbook.operators.sequences import merge_spans
from ringbook.programme import COMPLETED
from ringbook.schemas import DATE, BOOLEAN, TIMESTAMP_NTZ, LONG, STRING, columns
from ringbook.sources.store import DATE_PARTITION_COLUMNS
from ringbook.sources.table import Table
from ringbook.staging import StagedRows, stage
from ringbook.streaming.job import StreamJob


def _shift_dates(dates: Iterable[date], *day_offsets: int) -> list[date]:
    return sorted(
        {day + timedelta(days=offset) for day in dates for offset in day_offsets}
    )


def _filter_events(
    stream: DataFrame, condition: Column, **extra_cols: Column
) -> DataFrame:
    """Select the event key, ``date``, ``phone`` and ``extra_cols`` of matching events with a non-null phone."""
    events = routing.with_call_key(stream).filter(condition & isnotnull("phone"))
    return events.select(
        *EVENT_KEY, *CALL_KEY, *(expr.alias(name) for name, expr in extra_cols.items())
    )


@dataclass(frozen=True)
class Monitor(StreamJob):
    """Keeps a deduplicated event log and recomputes from it the groups affected by each micro-batch.

    A group (or "cell") is the output for one ``date`` and ``key``. Recomputing it retracts any results invalidated
    by late events. Events are joined to the store's ledger as of processing time, unless a static ``calls``
    DataFrame is provided.
    """

    schema = schemas.CALLBACKS
    logged: ClassVar[StructType]
    key: ClassVar[str]
    takes_back: ClassVar[bool] = True

    calls: DataFrame | None = None

    def calls_of(self, events: StagedRows) -> DataFrame:
        """Return the candidate ledger rows for a join with ``events``."""
        calls = (
            self.store.ledger.read(events.dates)
            if self.calls is None
            else self.calls.filter(is_on_dates(events.dates))
        )
        return events.narrow(calls, CALL_KEY)

    @property
    def log(self) -> Table:
        """The log of processed events, with the ``logged`` columns."""
        schema = StructType(
            [*columns(event_id=LONG, event_ts=TIMESTAMP_NTZ, date=DATE), *self.logged]
        )
        return self.store.table(f"{self.name}_log", schema, DATE_PARTITION_COLUMNS)

    @property
    @abstractmethod
    def table(self) -> Table:
        """The output table."""

    def match(self, events: StagedRows) -> DataFrame:
        """Enrich the events with the ``logged`` columns that come from the ledger."""
        return events.rows

    def cells_of(self, events: DataFrame) -> DataFrame:
        """Return one row per event and (``date``, ``key``) group that it affects."""
        return events

    @abstractmethod
    def findings(self, events: DataFrame, affected_groups: StagedRows) -> DataFrame:
        """Compute the output rows for ``affected_groups`` from all their logged events, as assigned by ``cells_of``."""

    def handle(self, batch: DataFrame) -> None:
        events = stage(batch.distinct())
        if not events.count:
            return
        existing = events.narrow(self.log.read(events.dates), EVENT_KEY)
        self.log.append(
            self.match(events).join(existing, EVENT_KEY, "left_anti"), events.dates
        )

        affected_groups = stage(
            self.cells_of(events.rows).select("date", self.key).distinct()
        )
        # Also read the next day, as groups near midnight can depend on its events.
        logged_events = self.cells_of(
            self.log.read(_shift_dates(affected_groups.dates, 0, 1))
        ).filter(is_on_dates(affected_groups.dates))
        updates = self.findings(
            affected_groups.narrow(logged_events, affected_groups.rows.columns),
            affected_groups,
        )
        self.table.amend(
            updates,
            self.key,
            affected_groups.dates,
            withdrawn=affected_groups.rows if self.takes_back else None,
        )

    def result(self) -> DataFrame:
        return self.table.read().drop("date")


def _assign_windows(events: DataFrame, *window_args: str) -> DataFrame:
    """Return one row per event and time window containing it, with ``window_start`` and its local ``date``."""
    windowed = events.withColumn("window_start", window("event_ts", *window_args).start)
    return windowed.withColumn("date", local_date(col("window_start")))


class TrafficCountMonitor(Monitor):
    """Counts played, rejected and ended calls in 15-minute tumbling windows."""

    name = "traffic"
    logged = columns(route=STRING)
    key = "window_start"
    counted_routes = {
        "n_played": "play",
        "n_inbound": "reject_inbound",
        "n_unknown": "reject_unknown",
        "n_ambiguous": "reject_ambiguous",
        "n_ended": "end_recorded",
        "n_unmatched": "end_unmatched",
    }

    @property
    def table(self) -> Table:
        """The counts, partitioned by window start date."""
        schema = columns(
            window_start=TIMESTAMP_NTZ,
            **dict.fromkeys(self.counted_routes, LONG),
            date=DATE,
        )
        return self.store.table(self.name, schema, DATE_PARTITION_COLUMNS)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return routing.with_call_key(stream).drop(
            "callSessionState", "durationInSeconds"
        )

    def match(self, events: StagedRows) -> DataFrame:
        caller_lookup = routing.build_caller_lookup(self.calls_of(events))
        return routing.match_events(events.rows, caller_lookup).withColumn(
            "route", routing.route()
        )

    def cells_of(self, events: DataFrame) -> DataFrame:
        return _assign_windows(events, "15 minutes")

    def findings(self, events: DataFrame, affected_groups: StagedRows) -> DataFrame:
        counts = (
            count_if(col("route") == route).alias(name)
            for name, route in self.counted_routes.items()
        )
        return events.groupBy("date", "window_start").agg(*counts)


class UnansweredRateMonitor(Monitor):
    """Flags sites where most calls in a one-hour sliding window went unanswered, a sign of a network failure."""

    name = "unanswered_alerts"
    logged = columns(site=STRING, unanswered=BOOLEAN)
    key = "window_start"
    least_ends = 5

    @property
    def table(self) -> Table:
        """The alerts, partitioned by window start date."""
        schema = columns(
            site=STRING,
            window_start=TIMESTAMP_NTZ,
            n_ends=LONG,
            n_unanswered=LONG,
            date=DATE,
        )
        return self.store.table(self.name, schema, DATE_PARTITION_COLUMNS)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return _filter_events(
            stream,
            is_end() & ~is_inbound(),
            unanswered=~answered(col("callSessionState")),
        )

    def match(self, events: StagedRows) -> DataFrame:
        return lookup_join(
            events.rows,
            routing.build_caller_lookup(self.calls_of(events), "site"),
            CALL_KEY,
            "inner",
        )

    def cells_of(self, events: DataFrame) -> DataFrame:
        return _assign_windows(events, "60 minutes", "15 minutes")

    def findings(self, events: DataFrame, affected_groups: StagedRows) -> DataFrame:
        return (
            events.groupBy("site", "date", "window_start")
            .agg(
                count("*").alias("n_ends"), count_if("unanswered").alias("n_unanswered")
            )
            .filter(
                (col("n_ends") >= self.least_ends)
                & (2 * col("n_unanswered") > col("n_ends"))
            )
        )


class UnfinishedCallMonitor(Monitor):
    """Detects connected calls with no end event for the same phone number within the timeout (``patience``)."""

    name = "unfinished_calls"
    logged = columns(phone=STRING, is_end=BOOLEAN)
    key = "cell"
    patience = timedelta(minutes=15)

    @property
    def table(self) -> Table:
        """The unfinished calls, partitioned by connect date. ``cell`` is the (phone, time bucket) grouping key."""
        key_schema = columns(phone=STRING, period=TIMESTAMP_NTZ)
        schema = columns(
            event_id=LONG,
            phone=STRING,
            start_ts=TIMESTAMP_NTZ,
            cell=key_schema,
            date=DATE,
        )
        return self.store.table(self.name, schema, DATE_PARTITION_COLUMNS)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return _filter_events(stream, is_end() | ~is_inbound(), is_end=is_end())

    def cells_of(self, events: DataFrame) -> DataFrame:
        # Buckets are as long as the timeout, so an end event can only match calls in its own or the previous bucket.
        window_start = col("window_start")
        bucket = col("period")
        buckets = when(
            col("is_end"), array(window_start, window_start - lit(self.patience))
        ).otherwise(array(window_start))
        bucketed = _assign_windows(
            events, f"{self.patience.seconds} seconds"
        ).withColumn("period", explode(buckets))
        return bucketed.withColumns(
            {"date": local_date(bucket), "cell": struct("phone", bucket)}
        )

    def findings(self, events: DataFrame, affected_groups: StagedRows) -> DataFrame:
        # Only two end events matter for each start: the last in its bucket and the first in the next. This avoids
        # a range join, which would be quadratic for phone numbers with many events.
        ts = col("event_ts")
        in_same_bucket = col("window_start") == col("period")
        ends = events.filter("is_end").groupBy("cell")
        ends = ends.agg(
            F.max(when(in_same_bucket, ts)).alias("last_end"),
            F.min(when(~in_same_bucket, ts)).alias("next_end"),
        )
        is_finished = holds(
            (col("last_end") >= ts) | (col("next_end") <= ts + lit(self.patience))
        )
        return (
            lookup_join(events.filter(~col("is_end")), ends, ["cell"])
            .filter(~is_finished)
            .withColumn("start_ts", ts)
        )

    def result(self) -> DataFrame:
        return super().result().drop("cell")


class CallerBurstMonitor(Monitor):
    """Detects bursts of inbound calls from the same phone number so that staff can call back."""

    name = "caller_bursts"
    logged = columns(phone=STRING)
    key = "phone"
    gap = timedelta(minutes=10)
    least_rings = 3

    @property
    def table(self) -> Table:
        """The bursts, split at midnight to limit recomputation to one day even if a number never stops calling."""
        schema = columns(
            phone=STRING,
            first_ts=TIMESTAMP_NTZ,
            last_ts=TIMESTAMP_NTZ,
            n_rings=LONG,
            date=DATE,
        )
        return self.store.table(self.name, schema, DATE_PARTITION_COLUMNS)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return _filter_events(stream, is_inbound() & is_connect())

    def findings(self, events: DataFrame, affected_groups: StagedRows) -> DataFrame:
        # Pre-aggregate into buckets as long as the gap, since calls in one bucket always belong to the same burst.
        buckets = events.groupBy(
            "phone", "date", time_bucket(col("event_ts"), self.gap).alias("period")
        ).agg(
            F.min("event_ts").alias("first_ts"),
            F.max("event_ts").alias("last_ts"),
            count("*").alias("n_rings"),
        )
        bursts = merge_spans(buckets.drop("period"), ["phone", "date"], self.gap)
        gap = lit(self.gap)
        near_midnight = local_date(col("first_ts") - gap) != local_date(
            col("last_ts") + gap
        )
        return bursts.filter((col("n_rings") >= self.least_rings) | near_midnight)

    def result(self) -> DataFrame:
        merged_bursts = merge_spans(super().result(), ["phone"], self.gap)
        return merged_bursts.filter(col("n_rings") >= self.least_rings)


class PhoneStateMonitor(Monitor):
    """Maintains a running summary of call outcomes per phone number.

    A late event can fall anywhere in a number's history, so each record also stores a summary for every day on
    which the number was called. Affected days are recomputed, and the daily summaries are rolled up into the record.
    """

    name = "phone_states"
    logged = columns(phone=STRING, state=STRING)
    key = "phone"
    takes_back = False
    summary = columns(
        n_ends=LONG,
        last_ts=TIMESTAMP_NTZ,
        last_state=STRING,
        last_completed_ts=TIMESTAMP_NTZ,
        n_failed_since=LONG,
    )

    @property
    def table(self) -> Table:
        """The state table, with one record per phone number."""
        days_type = ArrayType(columns(date=DATE, summary=self.summary))
        schema = StructType(
            [*columns(phone=STRING), *self.summary, *columns(days=days_type)]
        )
        return self.store.table(self.name, schema)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return _filter_events(
            stream, is_end() & ~is_inbound(), state=col("callSessionState")
        )

    def findings(self, events: DataFrame, affected_groups: StagedRows) -> DataFrame:
        # The collected list is bounded: a phone number has at most one summary per day.
        by_phone = self._summarise_days(events).groupBy("phone")
        updates = by_phone.agg(
            collect_list(struct("date", "summary")).alias("fresh_days")
        )
        unchanged_days = F.filter(
            "days", lambda day: ~array_contains("fresh_days.date", day.date)
        )
        merged_days = coalesce(concat(unchanged_days, "fresh_days"), "fresh_days")
        return (
            updates.join(
                affected_groups.narrow(self.table.read(), ["phone"]), "phone", "left"
            )
            .select("phone", sort_array(merged_days).alias("days"))
            .withColumn("record", self._add_up(col("days.summary")))
            .select("phone", "record.*", "days")
        )

    def result(self) -> DataFrame:
        return self.table.read().drop("days")

    @staticmethod
    def _summarise_days(end_events: DataFrame) -> DataFrame:
        group_keys = ["phone", "date"]
        completions = end_events.filter(col("state") == COMPLETED).groupBy(*group_keys)
        last_completed = completions.agg(F.max(event_sort_key()).alias("completed"))
        summary = struct(
            count("*").alias("n_ends"),
            F.max("event_ts").alias("last_ts"),
            max_by("state", event_sort_key()).alias("last_state"),
            F.max("completed.event_ts").alias("last_completed_ts"),
            count_if(~holds(event_sort_key() <= col("completed"))).alias(
                "n_failed_since"
            ),
        )
        return (
            lookup_join(end_events, last_completed, group_keys)
            .groupBy(*group_keys)
            .agg(summary.alias("summary"))
        )

    def _add_up(self, summaries: Column) -> Column:
        """Reduce a date-ordered array of daily summaries to a single summary."""

        def merge_summaries(acc: Column, day: Column) -> Column:
            prior_failures = when(day.last_completed_ts.isNull(), acc.n_failed_since)
            return struct(
                day.n_ends + zeroifnull(acc.n_ends),
                day.last_ts,
                day.last_state,
                coalesce(day.last_completed_ts, acc.last_completed_ts),
                day.n_failed_since + zeroifnull(prior_failures),
            ).cast(self.summary)

        return aggregate(summaries, lit(None).cast(self.summary), merge_summaries)
