"""Reports on the telephony provider's reliability and latency."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    avg,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    lit,
    struct,
    transform,
    when,
    window,
)

from ringbook.functions.calendar import count_whole_units
from ringbook.functions.events import is_end, is_inbound
from ringbook.functions.ledger import CALL_KEY
from ringbook.functions.logic import true_condition_names
from ringbook.operators.acks import parse_replies
from ringbook.operators.joins import lookup_join
from ringbook.operators.routing import with_call_key
from ringbook.operators.sequences import merge_spans
from ringbook.programme import AFTERNOON, MORNING, SLOTS


def find_ack_mismatches(responses: DataFrame) -> DataFrame:
    """Find phone numbers for which a successful response does not match the request, and classify the mismatch."""

    def build_phone_struct(phone: Column, was_sent: bool, status: Column) -> Column:
        return struct(
            phone.alias("phone"),
            lit(was_sent).alias("was_sent"),
            status.alias("status"),
        )

    request_entries = transform(
        "numbers",
        lambda phone: build_phone_struct(phone, True, lit(None).cast("string")),
    )
    response_entries = transform(
        "entries",
        lambda entry: build_phone_struct(entry.phoneNumber, False, entry.status),
    )
    # Most responses exactly match a request with no duplicate numbers, so filter them out before the shuffle.
    is_exact_match = (col("entries.phoneNumber") == col("numbers")) & (
        array_distinct("numbers") == col("numbers")
    )
    issue = (
        when(col("n_entries") == 0, "no_entry")
        .when(col("n_sent") == 0, "not_sent")
        .when(col("conflicting"), "conflicting")
        .when(col("n_sent") != col("n_entries"), "count_differs")
    )
    return (
        parse_replies(responses)
        .filter(col("entries").isNotNull() & ~is_exact_match)
        .select("batch_id", inline(concat(request_entries, response_entries)))
        .groupBy("batch_id", "phone")
        .agg(
            count_if("was_sent").alias("n_sent"),
            count_if(~col("was_sent")).alias("n_entries"),
            (F.min("status") != F.max("status")).alias("conflicting"),
        )
        .select("batch_id", "phone", "n_sent", "n_entries", issue.alias("issue"))
        .filter(col("phone").isNotNull() & col("issue").isNotNull())
    )


def find_outages(responses: DataFrame, interval: str = "10 minutes") -> DataFrame:
    """Find outages by merging consecutive intervals in which more than half of the batch requests failed."""
    is_failed = col("failure").isNotNull()
    outage_intervals = (
        parse_replies(responses)
        .groupBy(window("sent_ts", interval))
        .agg(
            count("*").alias("n_batches"),
            count_if(is_failed).alias("n_failed"),
            F.sum(when(is_failed, array_size("numbers"))).alias("n_numbers"),
        )
        .filter(2 * col("n_failed") > col("n_batches"))
        .withColumns({"first_ts": col("window.start"), "last_ts": col("window.end")})
        .drop("window")
    )
    # Merge within each day first. Only outages that touch midnight (at most two per day) are then merged across days.
    max_gap = timedelta(0)
    day = col("first_ts").cast("date")
    daily_outages = merge_spans(
        outage_intervals.withColumn("day", day), ["day"], max_gap
    )
    date_just_before_start = (col("first_ts") - lit(timedelta.resolution)).cast("date")
    partition_day = when(date_just_before_start == col("last_ts").cast("date"), day)
    merged = merge_spans(
        daily_outages.withColumn("day", partition_day), ["day"], max_gap
    )
    return merged.drop("day").withColumnsRenamed(
        {"first_ts": "start_ts", "last_ts": "end_ts"}
    )


def find_queued_without_outcome(calls: DataFrame, events: DataFrame) -> DataFrame:
    """Find queued attempts with no end time, and summarise the logged end events that could backfill it."""
    missing_outcome_by_slot = {
        slot: col(f"{slot}_at_queued") & col(f"{slot}_endtime").isNull()
        for slot in SLOTS
    }
    attempts = calls.filter("actual_call").select(
        "uuid",
        explode(true_condition_names(missing_outcome_by_slot)).alias("slot"),
        *CALL_KEY,
    )
    end_event_counts = (
        with_call_key(events.filter(is_end()))
        .groupBy(*CALL_KEY)
        .agg(
            count_distinct("event_id").alias("n_pending"),
            F.max("event_ts").alias("last_pending_ts"),
        )
    )
    joined = lookup_join(attempts, end_event_counts, CALL_KEY).fillna(0, ["n_pending"])
    return joined.select(*attempts.columns, "n_pending", "last_pending_ts")


def compute_dial_delays(responses: DataFrame, events: DataFrame) -> DataFrame:
    """Compute the provider's latency per run, from the first request for a phone number to its first event.

    An outbound event is attributed to the afternoon slot if it is at or after the afternoon request, otherwise to
    the morning slot if at or after the morning request. The afternoon run should wait for the longest morning delay.
    """
    requests = responses.select(
        "date", "slot", "sent_ts", explode("numbers").alias("phone")
    ).dropna()
    first_request_exprs = (
        F.min(when(col("slot") == slot, col("sent_ts"))).alias(slot) for slot in SLOTS
    )
    first_requests = requests.groupBy(*CALL_KEY).agg(*first_request_exprs)

    event_ts = col("event_ts")
    slot = when(event_ts >= col(AFTERNOON), AFTERNOON).when(
        event_ts >= col(MORNING), MORNING
    )
    sent_ts = when(slot == AFTERNOON, col(AFTERNOON)).otherwise(col(MORNING))
    delays = (
        lookup_join(
            with_call_key(events.filter(~is_inbound())),
            first_requests,
            CALL_KEY,
            "inner",
        )
        .groupBy(*CALL_KEY, slot.alias("slot"))
        .agg(
            F.min(count_whole_units(event_ts - sent_ts, timedelta(seconds=1))).alias(
                "seconds"
            )
        )
        .dropna(subset="slot")
    )
    requests_by_slot = first_requests.unpivot(
        CALL_KEY, list(SLOTS), "slot", "sent_ts"
    ).dropna()
    return (
        requests_by_slot.unionByName(delays, allowMissingColumns=True)
        .groupBy("date", "slot")
        .agg(
            count("sent_ts").alias("n_numbers"),
            count("seconds").alias("n_heard"),
            avg("seconds").alias("mean_seconds"),
            F.max("seconds").alias("max_seconds"),
        )
    )
