"""Queries over requests dispatched to the telephony provider and its responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ringbook.jobs import dispatch
from ringbook.operators import acks
from ringbook.plans.common import ORIGIN, create_scratch_store
from ringbook.reports import provider
from ringbook.sources.inputs import InputTables, read
from ringbook.sources.store import Store


def _read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return InputTables(spark, data_dir)["responses"]


def dispatch_outbox(
    spark: SparkSession, data_dir: str, origin: str = ORIGIN
) -> DataFrame:
    """Write all pending calls to the outbox and return it."""
    store = create_scratch_store(InputTables(spark, data_dir))
    dispatch.rebuild_outbox(store, origin)
    return store.outbox.read()


def explode_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode responses into one row per acknowledged number. Malformed responses are quarantined."""
    return dispatch.parse_responses(
        Store.scratch(spark), _read_responses(spark, data_dir)
    )


def bulk_error_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per number in a batch that failed entirely, with the resulting queue status."""
    failed_batches = acks.parse_replies(_read_responses(spark, data_dir)).filter(
        col("failure").isNotNull()
    )
    return acks.extract_phone_acks(failed_batches).select(
        "ack.batch_id",
        "date",
        "slot",
        "phone",
        col("ack.at_queued").alias("queued"),
        col("ack.at_queue_status").alias("queue_status"),
    )


def reconcile_acks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether the provider accepted each dialled call."""
    return acks.reconcile(
        *read(spark, data_dir, "calls"), _read_responses(spark, data_dir)
    )


def dispatch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each batch with its number of queued calls and its overall status."""
    return acks.summarize_batches(acks.parse_replies(_read_responses(spark, data_dir)))


def ack_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find numbers for which the provider's response does not match the request."""
    return provider.find_ack_mismatches(_read_responses(spark, data_dir))


def provider_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods in which most provider requests failed, with the count of affected numbers."""
    return provider.find_outages(_read_responses(spark, data_dir))


def queued_without_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accepted calls with no recorded outcome, flagging those recoverable from the event log."""
    return provider.find_queued_without_outcome(
        *read(spark, data_dir, "calls", "callbacks")
    )


def dial_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the provider's dialling latency for each run, to help set the interval between runs."""
    return provider.compute_dial_delays(
        *read(spark, data_dir, "responses", "callbacks")
    )
