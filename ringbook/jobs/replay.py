"""Rebuild daily ledger partitions by replaying the logs.

Settling a day is not idempotent, because a late event can overwrite the outcome that the afternoon run based its
decision on. Both jobs therefore read from a ledger snapshot that they do not write to.
"""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit

from ringbook.functions.calendar import is_on_local_date
from ringbook.functions.ledger import CALL_KEY, is_planned_by_morning_run
from ringbook.functions.logic import holds, true_condition_names
from ringbook.jobs.runs import admit_plan
from ringbook.operators.dispatch import build_outbox_rows
from ringbook.operators.replay import (
    get_applied_activity,
    aggregate_logged_activity,
    replay_activity,
)
from ringbook.operators.routing import filter_events_by_call_key, with_call_key
from ringbook.programme import AFTERNOON, MORNING
from ringbook.sources.inputs import InputTables
from ringbook.sources.store import Store
from ringbook.staging import checkpoint, stage


def replay_day(
    store: Store,
    inputs: InputTables,
    run_date: date,
    origin: str,
    attempt: str = "first",
) -> None:
    """Plan one day, replay both runs and all its events, and overwrite that day in the ledger and outbox.

    The day's rows are snapshotted when this ``attempt`` first starts, and a retry after an interruption starts from
    that snapshot. Rerunning a completed attempt is a no-op; use a new name to start from the current ledger.
    """
    replay_fn = partial(_run_replay, store, inputs, run_date, origin)
    store.attempt(
        f"replay_{run_date:%Y%m%d}_{attempt}", store.ledger.read([run_date]), replay_fn
    )


def _run_replay(
    store: Store, inputs: InputTables, run_date: date, origin: str, opening: DataFrame
) -> None:
    added_df = admit_plan(store, inputs, opening, run_date).rows.withColumn(
        "is_added", lit(True)
    )
    planned_df = opening.withColumn("is_added", lit(False)).unionByName(added_df)
    responses = inputs["responses"].filter(col("date") == run_date)
    events = inputs["callbacks"].filter(is_on_local_date(col("event_ts"), run_date))
    activity = stage(
        aggregate_logged_activity(
            planned_df, responses, events, inputs["runs"], inputs["audio_files"]
        )
    )
    replayed_df = checkpoint(
        replay_activity(planned_df, activity.join_side, inputs["runs"])
    )

    slots = true_condition_names(
        {
            MORNING: col("actual_call") & is_planned_by_morning_run(),
            AFTERNOON: col("retried"),
        }
    )
    dialled_df = replayed_df.select("uuid", *CALL_KEY, explode(slots).alias("slot"))
    store.outbox.replace_partitions(build_outbox_rows(dialled_df, origin))
    store.applied.append(get_applied_activity(activity.rows), [run_date])
    store.ledger.replace_dates(replayed_df, [run_date])


def catch_up(
    store: Store, calls: DataFrame, inputs: InputTables, regroup: bool = True
) -> None:
    """Apply all logged responses and events to ``calls``, a partially processed ledger, and store the result.

    To catch up the store's own ledger, run this as a ``Store.attempt``. Events that match no call are quarantined.
    Disable ``regroup`` for a short-lived copy covering a few weeks: it saves a shuffle but produces smaller files.
    """
    responses = inputs["responses"]
    events = inputs["callbacks"]
    runs = inputs["runs"]
    activity = stage(
        aggregate_logged_activity(calls, responses, events, runs, inputs["audio_files"])
    )
    unmatched_keys = stage(activity.rows.filter("is_stray").select(*CALL_KEY))
    candidates_df = unmatched_keys.other_side(with_call_key(events), CALL_KEY).select(
        *events.columns
    )
    unmatched_df = filter_events_by_call_key(candidates_df, unmatched_keys.join_side)
    store.quarantine("events").overwrite(
        unmatched_df.withColumn("reason", lit("no_call"))
    )
    store.applied.append(get_applied_activity(activity.rows), activity.dates)
    matched_df = activity.join_side.filter(~holds(col("is_stray")))
    store.ledger.replace_partitions(replay_activity(calls, matched_df, runs), regroup)
