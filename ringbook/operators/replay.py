"""Reconstruct the ledger state for whole days by replaying the logs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, struct, when

from ringbook.functions.events import is_connect, is_end, is_inbound, outcome_struct
from ringbook.functions.ledger import (
    ACK_FIELDS,
    AUDIO_FIELDS,
    CALL_KEY,
    OUTCOME_FIELDS,
    current_slot,
    needs_retry,
    slot_after_switch,
    undialled_uuid,
    write_slot,
)
from ringbook.functions.logic import holds
from ringbook.functions.messages import audio_key
from ringbook.operators.acks import get_latest_acks
from ringbook.operators.joins import lookup_join
from ringbook.operators.recording import audio_values
from ringbook.operators.routing import (
    build_caller_lookup,
    resolve_assets,
    with_call_key,
    with_cutover,
)
from ringbook.programme import AFTERNOON, MORNING, SLOTS


def aggregate_logged_activity(
    calls: DataFrame,
    responses: DataFrame,
    events: DataFrame,
    runs: DataFrame,
    audio_files: DataFrame,
) -> DataFrame:
    """Aggregate the logs to one row per date and phone, the key that links log entries to calls.

    ``is_stray`` flags a number that had events on a day when it was not dialled.
    """
    return _aggregate_event_updates(calls, events, runs, audio_files).join(
        get_latest_acks(responses), CALL_KEY, "full"
    )


def get_applied_activity(activity: DataFrame) -> DataFrame:
    """Return the ack and call outcome in effect for each slot once ``activity`` has been applied."""
    late_outcomes = {
        slot: when(col("late_slot") == slot, col("late_outcome")) for slot in SLOTS
    }
    final_outcomes = late_outcomes | {
        MORNING: coalesce(late_outcomes[MORNING], "early_outcome")
    }
    ack_cols = (f"{slot}_ack" for slot in SLOTS)
    outcome_cols = (
        when(~col("is_stray"), final_outcomes[slot]).alias(f"{slot}_outcome")
        for slot in SLOTS
    )
    return activity.select(*CALL_KEY, *ack_cols, *outcome_cols)


def replay_activity(
    calls: DataFrame, activity: DataFrame, runs: DataFrame
) -> DataFrame:
    """Apply ``aggregate_logged_activity`` output to the ledger and flag rows an afternoon run ``retried``.

    Each day is replayed in four steps: the morning acks, events before the afternoon run, the run itself, and
    events from then on. Dates missing from ``runs`` get only the first two. All steps share a single join.
    """
    df = with_cutover(
        lookup_join(calls, activity, CALL_KEY, salt=undialled_uuid()), runs
    )

    df = df.withColumns(
        write_slot(MORNING, ACK_FIELDS, col("morning_ack"))
        | write_slot(MORNING, AUDIO_FIELDS, col("early_audio"))
        | write_slot(MORNING, OUTCOME_FIELDS, col("early_outcome"))
    )

    # Use a non-null struct so that a retry's queue columns are cleared even if no request included it.
    afternoon_ack = struct(
        *(col("afternoon_ack")[field].alias(field) for field in ACK_FIELDS)
    )
    is_retried = col("retried")
    df = df.withColumn(
        "retried", col("cutover_ts").isNotNull() & needs_retry()
    ).withColumns(
        {"curr_call": when(is_retried, AFTERNOON).otherwise(col("curr_call"))}
        | write_slot(AFTERNOON, ACK_FIELDS, when(is_retried, afternoon_ack))
    )

    late_updates = {}
    for slot in SLOTS:
        is_current = col("late_slot") == slot
        late_updates |= write_slot(
            slot, AUDIO_FIELDS, when(is_current, col("late_audio"))
        )
        late_updates |= write_slot(
            slot, OUTCOME_FIELDS, when(is_current, col("late_outcome"))
        )
    return df.withColumns(late_updates).select(*calls.columns, "retried")


def _aggregate_event_updates(
    calls: DataFrame, events: DataFrame, runs: DataFrame, audio_files: DataFrame
) -> DataFrame:
    """Aggregate events per date and phone into updates before and after the afternoon cutover, with the target slot."""
    is_after_cutover = holds(col("event_ts") >= col("cutover_ts"))
    is_outbound_connect = is_connect() & ~is_inbound()
    event_summary = (
        with_cutover(with_call_key(events), runs)
        .groupBy(*CALL_KEY)
        .agg(
            F.max(when(is_end() & ~is_after_cutover, outcome_struct())).alias(
                "early_outcome"
            ),
            F.max(when(is_end() & is_after_cutover, outcome_struct())).alias(
                "late_outcome"
            ),
            bool_or(is_outbound_connect & ~is_after_cutover).alias("early_connect"),
            bool_or(is_outbound_connect & is_after_cutover).alias("late_connect"),
        )
    )
    routing_cols = (
        "audio_key",
        "actual_call",
        "curr_call",
        "morning_endstatus",
        "afternoon_at_queued",
    )
    first_calls = build_caller_lookup(
        calls.withColumn("audio_key", audio_key()), *routing_cols
    )

    # Post-cutover events use the slot of the number's first call, so apply its morning outcome and the slot switch.
    phone_state = (
        resolve_assets(event_summary.join(first_calls, CALL_KEY, "left"), audio_files)
        .withColumns(write_slot(MORNING, ["endstatus"], col("early_outcome")))
        .withColumn("curr_call", slot_after_switch())
    )
    audio = when(col("n_matches") == 1, struct(*audio_values()))
    return phone_state.select(
        *CALL_KEY,
        when(col("early_connect"), audio).alias("early_audio"),
        "early_outcome",
        current_slot().alias("late_slot"),
        when(col("late_connect"), audio).alias("late_audio"),
        "late_outcome",
        col("n_matches").isNull().alias("is_stray"),
    )
