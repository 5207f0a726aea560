"""Traffic reports on the call event log. Every report counts duplicate events once."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    hour,
    lit,
    weekday,
    when,
)

from ringbook import programme
from ringbook.functions import calendar
from ringbook.functions.events import (
    answered,
    event_sort_key,
    is_connect,
    is_end,
    is_inbound,
)
from ringbook.functions.ledger import CALL_KEY
from ringbook.functions.logic import true_condition_names
from ringbook.operators.joins import lookup_join
from ringbook.operators.routing import build_caller_lookup, with_call_key, with_cutover
from ringbook.operators.sequences import asof_join_previous, with_next_value

# Each phone number's events are split into time buckets of this size, which are sorted in parallel.
TIME_BUCKET_SIZE = timedelta(seconds=10)


def build_call_sessions(
    events: DataFrame, max_duration: timedelta = timedelta(hours=2)
) -> DataFrame:
    """Sessionize call events into one row per connect event.

    A session is closed only if the phone number's next event is an end event within ``max_duration``.
    """
    timeline = (
        events.filter(col("callerNumber").isNotNull())
        .select(
            "event_id",
            "event_ts",
            "callerNumber",
            "direction",
            "callSessionState",
            is_end().alias("ends"),
        )
        .distinct()
    )
    bucket = calendar.time_bucket(col("event_ts"), TIME_BUCKET_SIZE)
    paired = with_next_value(
        timeline,
        ["callerNumber"],
        event_sort_key("ends", "callSessionState"),
        bucket,
        "next",
    )
    elapsed = col("next.event_ts") - col("event_ts")
    is_closed = col("next.ends") & (elapsed <= lit(max_duration))
    return paired.filter(~col("ends")).select(
        col("event_id").alias("start_event_id"),
        col("callerNumber").alias("phone"),
        col("event_ts").alias("start_ts"),
        "direction",
        when(is_closed, col("next.event_ts")).alias("end_ts"),
        when(is_closed, col("next.event_id")).alias("end_event_id"),
        when(is_closed, col("next.callSessionState")).alias("end_state"),
        when(
            is_closed, calendar.count_whole_units(elapsed, timedelta(milliseconds=1))
        ).alias("elapsed_ms"),
    )


def find_straddling_calls(events: DataFrame, runs: DataFrame) -> DataFrame:
    """Return outbound calls that connected before a ``boundary`` and ended at or after it.

    End events are attributed to the slot and date in which they arrive. A call that spans the ``cutover`` is
    therefore retried even though it connected, and one that spans ``midnight`` has its outcome attributed to
    the next day.
    """
    start = col("start_ts")
    end = col("end_ts")
    cutover = col("cutover_ts")
    boundary_conditions = {
        "cutover": (start < cutover) & (cutover <= end),
        "midnight": col("date") != calendar.local_date(end),
    }
    sessions = (
        build_call_sessions(events)
        .filter(~is_inbound())
        .withColumn("date", calendar.local_date(start))
    )
    return with_cutover(sessions, runs).select(
        "start_event_id",
        explode(true_condition_names(boundary_conditions)).alias("boundary"),
        *CALL_KEY,
        "start_ts",
        "end_ts",
        "end_state",
    )


def returned_calls(
    events: DataFrame, max_wait: timedelta = timedelta(hours=24)
) -> DataFrame:
    """Match each inbound call to the latest preceding outbound call within ``max_wait``, its likely cause."""
    events = events.withColumnRenamed("callerNumber", "phone").filter(
        col("phone").isNotNull()
    )
    inbound_calls = (
        events.filter(is_inbound() & is_connect())
        .select("phone", "event_ts", "event_id")
        .distinct()
    )
    outbound_ends = events.filter(~is_inbound() & is_end()).select(
        "phone", "event_ts", "event_id", "callSessionState"
    )
    bucket = calendar.time_bucket(col("event_ts"), TIME_BUCKET_SIZE)
    wait = col("event_ts") - col("cause.event_ts")
    within_max_wait = wait <= lit(max_wait)
    return asof_join_previous(
        inbound_calls, outbound_ends.distinct(), ["phone"], "event_ts", bucket, "cause"
    ).select(
        "event_id",
        "phone",
        when(within_max_wait, col("cause.event_id")).alias("cause_event_id"),
        when(within_max_wait, col("cause.callSessionState")).alias("cause_state"),
        when(
            within_max_wait, calendar.count_whole_units(wait, timedelta(seconds=1))
        ).alias("wait_seconds"),
    )


def find_overwritten_outcomes(events: DataFrame, calls: DataFrame) -> DataFrame:
    """Return the dates and phones where an inbound call's end event overwrites the outbound call's outcome."""
    end_event = event_sort_key(col("callSessionState").alias("state"))
    return (
        with_call_key(events.filter(is_end()))
        .groupBy(*CALL_KEY)
        .agg(
            F.max(end_event).alias("final"),
            F.max(when(~is_inbound(), end_event)).alias("hidden"),
        )
        .filter(col("final.event_id") != col("hidden.event_id"))
        .join(build_caller_lookup(calls), CALL_KEY, "left_semi")
        .select(
            *CALL_KEY,
            col("final.event_id").alias("final_event_id"),
            col("final.state").alias("final_state"),
            col("hidden.event_id").alias("hidden_event_id"),
            col("hidden.state").alias("hidden_state"),
            (answered(col("final.state")) != answered(col("hidden.state"))).alias(
                "answer_flipped"
            ),
        )
    )


def compute_answers_by_hour(events: DataFrame, calls: DataFrame) -> DataFrame:
    """Aggregate outbound call outcomes by local weekday, hour and phone type."""
    outbound_ends = events.filter(is_end() & ~is_inbound()).select(
        "event_id", "event_ts", "callerNumber", "callSessionState"
    )
    single_calls = (
        calls.filter("actual_call")
        .groupBy(*CALL_KEY)
        .agg(count("*").alias("n_calls"), F.min("phone_type").alias("phone_type"))
        .filter(col("n_calls") == 1)
    )
    local_ts = calendar.to_local_time(col("event_ts"))
    state = col("callSessionState")
    return (
        lookup_join(
            with_call_key(outbound_ends.distinct()), single_calls, CALL_KEY, "inner"
        )
        .groupBy(
            (weekday("date") + 1).alias("weekday"),
            hour(local_ts).alias("hour"),
            "phone_type",
        )
        .agg(
            count("*").alias("n_ends"),
            count_if(state == programme.NOT_ANSWERED).alias("n_unanswered"),
            count_if(state == programme.COMPLETED).alias("n_completed"),
        )
        .withColumn("completion_rate", col("n_completed") / col("n_ends"))
    )


def build_programme_calendar(spark: SparkSession) -> DataFrame:
    """Return one row per programme week, with its UTC start and end timestamps and its clinic Monday."""
    week = col("id").cast("int")
    return spark.range(1, programme.WEEK_COUNT + 1, numPartitions=1).select(
        week.alias("week"),
        calendar.week_start(week).alias("start_ts"),
        calendar.week_start(week + 1).alias("end_ts"),
        calendar.monday_of_week(week).alias("monday"),
    )


def compute_weekly_traffic(events: DataFrame) -> DataFrame:
    """Return the programme calendar with distinct event and caller counts per week."""
    # Each event has one caller, so pre-aggregating by caller gives both distinct counts in a single pass.
    counts = (
        events.groupBy(
            calendar.week_of_instant(col("event_ts")).alias("week"), "callerNumber"
        )
        .agg(count_distinct("event_id").alias("n_events"))
        .groupBy("week")
        .agg(
            F.sum("n_events").alias("n_events"),
            count("callerNumber").alias("n_callers"),
        )
    )
    return (
        build_programme_calendar(events.sparkSession)
        .join(counts, "week", "left")
        .fillna(0)
    )
