"""End-to-end queries for single runs and full days, from the case tables and logs to the ledger."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ringbook import schemas
from ringbook.functions.calendar import is_on_local_date
from ringbook.functions.ledger import needs_retry
from ringbook.functions.logic import holds
from ringbook.jobs.replay import catch_up, replay_day
from ringbook.jobs.runs import run_afternoon, run_morning, switch_to_afternoon
from ringbook.operators.replay import aggregate_logged_activity
from ringbook.plans.common import AUDIO_URL, ORIGIN, RUN_DATE, create_scratch_store
from ringbook.reports import operations
from ringbook.sources.inputs import InputTables
from ringbook.sources.store import Store
from ringbook.sources.table import count_by_date, collect_dates
from ringbook.streaming.ledger import CallbackStream


def morning_run(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Run the morning job and return the inserted ledger rows with the provider's queue status."""
    inputs = InputTables(spark, data_dir)
    store = create_scratch_store(inputs)
    run_morning(store, inputs, inputs["responses"], run_date, ORIGIN)
    existing_rows = inputs["calls"].filter(col("date") == run_date)
    inserted_rows = store.ledger.read([run_date]).join(
        existing_rows, "uuid", "left_anti"
    )
    return inserted_rows.select(
        *schemas.LEDGER_REQUIRED_COLUMNS, "morning_at_queued", "morning_at_queue_status"
    )


def afternoon_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the afternoon job for every date in the ``runs`` table and return the stored retries."""
    inputs = InputTables(spark, data_dir)
    store = create_scratch_store(inputs)
    run_dates = collect_dates(inputs["runs"])
    run_afternoon(store, inputs["responses"], run_dates, ORIGIN)
    retries = store.ledger.read(run_dates).join(
        inputs["calls"].filter(needs_retry()), "uuid", "left_semi"
    )
    return retries.select(
        "uuid",
        "pid",
        "date",
        "phone",
        "curr_call",
        "afternoon_at_queued",
        "afternoon_at_queue_status",
    )


def guarded_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Move every date's retries to the afternoon slot with a row-count check, and return each row's slot."""
    inputs = InputTables(spark, data_dir)
    store = create_scratch_store(inputs)
    switch_to_afternoon(store, count_by_date(inputs["calls"].filter(needs_retry())))
    return store.ledger.read().select("uuid", "date", "curr_call")


def day_replay(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Rebuild one day from its inputs and logs in a single pass, and return its final ledger rows."""
    inputs = InputTables(spark, data_dir)
    store = create_scratch_store(inputs)
    replay_day(store, inputs, run_date, ORIGIN)
    return store.ledger.read([run_date])


def live_day_stream(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Simulate a live day: run the morning job, stream events, run the afternoon job, then stream the rest."""
    inputs = InputTables(spark, data_dir)
    store = create_scratch_store(inputs)
    stream = CallbackStream(
        store,
        inputs["audio_files"],
        AUDIO_URL,
        inputs["calls"].filter(col("date") == run_date),
    )
    events = inputs["callbacks"].filter(is_on_local_date(col("event_ts"), run_date))
    run = inputs["runs"].filter(col("date") == run_date)
    is_after_cutover = holds(col("event_ts") >= run.select("cutover_ts").scalar())

    run_morning(store, inputs, inputs["responses"], run_date, ORIGIN)
    stream.backfill(events.filter(~is_after_cutover), batches=2)
    if not run.isEmpty():
        run_afternoon(store, inputs["responses"], [run_date], ORIGIN)
        stream.backfill(events.filter(is_after_cutover), batches=2)
    return store.ledger.read([run_date])


def ledger_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all logged responses and events to a partially updated ledger and return the result."""
    inputs = InputTables(spark, data_dir)
    store = Store.scratch(spark)
    catch_up(store, inputs["calls"], inputs)
    return store.ledger.read()


def ledger_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily drift between the ledger and its logs: what a catch-up would backfill or overwrite."""
    inputs = InputTables(spark, data_dir)
    calls = inputs["calls"]
    responses = inputs["responses"]
    runs = inputs["runs"]
    activity = aggregate_logged_activity(
        calls, responses, inputs["callbacks"], runs, inputs["audio_files"]
    )
    return operations.compute_ledger_drift(calls, activity, runs)
