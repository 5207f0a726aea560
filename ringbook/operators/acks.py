"""Parse the provider's responses to dial requests into per-call acknowledgements (acks)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_except,
    array_size,
    arrays_zip,
    coalesce,
    col,
    concat,
    inline,
    isnotnull,
    isnull,
    lit,
    posexplode,
    schema_of_variant,
    size,
    struct,
    when,
)

from ringbook import programme
from ringbook.functions.ledger import CALL_KEY
from ringbook.functions.logic import with_pushdown_barrier, holds
from ringbook.functions.text import parse_json_strict
from ringbook.operators.joins import lookup_join

_ENTRIES_SCHEMA = "array<struct<phoneNumber: string, status: string>>"

# Parse errorMessage as a variant because a string field would also accept non-string JSON such as 5 or {}.
_BODY_SCHEMA = f"struct<errorMessage: variant, entries: {_ENTRIES_SCHEMA}>"
_VARIANT_BODY_SCHEMA = "struct<errorMessage: variant, entries: variant>"


def parse_response_body(body: Column) -> Column:
    """Parse ``errorMessage`` and ``entries`` from a response body. Returns null if it is not a JSON object."""
    # Fall back to the slower variant parse for valid JSON whose entries do not match the schema.
    return coalesce(
        parse_json_strict(body, _BODY_SCHEMA),
        parse_json_strict(body, _VARIANT_BODY_SCHEMA).try_cast(_BODY_SCHEMA),
    )


def parse_replies(responses: DataFrame) -> DataFrame:
    """Parse each response body and add the results as columns.

    A batch that failed entirely gets a ``failure`` (``client_error`` or ``api_error``) and a ``bulk_status``
    that applies to all its numbers. Other batches get ``entries``. ``malformed`` flags client errors caused
    by an unparseable body.
    """
    body = parse_response_body(when(isnull("client_error"), col("body")))
    message_variant = col("_body.errorMessage")
    entries = col("_body.entries")
    message = when(
        schema_of_variant(message_variant) == "STRING", message_variant.cast("string")
    )
    is_success = (message == programme.NO_ERROR) & entries.isNotNull()
    is_api_error = message != programme.NO_ERROR
    client_error = coalesce("client_error", lit(programme.MALFORMED_RESPONSE))

    def select_by_error_type(
        on_api_error: Column | str | bool, on_client_error: Column | str
    ) -> Column:
        return (
            when(is_success, None)
            .when(is_api_error, on_api_error)
            .otherwise(on_client_error)
        )

    return responses.withColumn("_body", with_pushdown_barrier(body)).select(
        *responses.columns,
        when(is_success, entries).alias("entries"),
        select_by_error_type("api_error", "client_error").alias("failure"),
        select_by_error_type(
            concat(lit(programme.API_ERROR_PREFIX), message),
            concat(lit(programme.CLIENT_ERROR_PREFIX), client_error),
        ).alias("bulk_status"),
        holds(select_by_error_type(False, isnull("client_error"))).alias("malformed"),
    )


def explode_entries(replies: DataFrame) -> DataFrame:
    """Explode successful replies into one row per entry, with its array position."""
    entries = replies.select(
        "batch_id", "date", "slot", posexplode("entries").alias("pos", "entry")
    )
    return entries.select(
        "batch_id",
        "date",
        "slot",
        "pos",
        col("entry.phoneNumber").alias("phone"),
        "entry.status",
    )


def summarize_batches(replies: DataFrame) -> DataFrame:
    """Count the queued entries in each batch and classify its outcome in ``verdict``."""
    queued_count = array_size(
        F.filter("entries", lambda entry: entry.status == programme.QUEUED)
    )
    batch_status = (
        when(col("calls_queued") == array_size("entries"), "ok")
        .when(col("calls_queued") == 0, "all_failed")
        .otherwise("partial")
    )
    return replies.withColumn(
        "calls_queued", coalesce(queued_count, lit(0)).cast("long")
    ).select(
        "batch_id",
        "date",
        "slot",
        array_size("numbers").cast("long").alias("n_numbers"),
        "calls_queued",
        coalesce("failure", batch_status).alias("verdict"),
    )


def extract_phone_acks(replies: DataFrame) -> DataFrame:
    """Extract the acks for the numbers sent in each batch, as rows of date, slot, phone and ``ack``.

    The ``ack`` struct sorts by batch and entry position, so its maximum is the latest ack. A number without an
    entry gets the bulk status, or nulls if the batch succeeded. Entries for unsent numbers are dropped.
    """
    entries = coalesce("entries", array().cast(_ENTRIES_SCHEMA))
    unsent_phones = array_compact(array_except(entries.phoneNumber, "numbers"))
    requested_entries = F.filter(
        entries, lambda entry: ~array_contains("unsent", entry.phoneNumber)
    )
    entry_phones = col("entries.phoneNumber")
    phones = concat(entry_phones, array_except("numbers", entry_phones)).alias("phone")
    phone_statuses = posexplode(
        arrays_zip(phones, col("entries.status").alias("status"))
    )

    status = coalesce("bulk_status", "answer.status")
    has_response = isnotnull("bulk_status") | (col("pos") < col("n_listed"))
    is_queued = when(has_response, status.eqNullSafe(programme.QUEUED))
    ack = struct(
        "batch_id", "pos", is_queued.alias("at_queued"), status.alias("at_queue_status")
    )
    return (
        replies.withColumn("unsent", with_pushdown_barrier(unsent_phones))
        .withColumn(
            "entries", when(size("unsent") > 0, requested_entries).otherwise(entries)
        )
        .select("*", size("entries").alias("n_listed"))
        .select(
            "batch_id",
            "date",
            "slot",
            "bulk_status",
            "n_listed",
            phone_statuses.alias("pos", "answer"),
        )
        .select("date", "slot", "answer.phone", ack.alias("ack"))
        .filter(isnotnull("phone"))
    )


def get_latest_acks(
    responses: DataFrame, slots: Sequence[str] = programme.SLOTS
) -> DataFrame:
    """Return one row per date and phone, with each slot's latest ack in ``<slot>_ack``."""
    acks = extract_phone_acks(parse_replies(responses.filter(col("slot").isin(*slots))))
    return acks.groupBy(*CALL_KEY).agg(
        *(F.max(_ack_for_slot(slot)).alias(f"{slot}_ack") for slot in slots)
    )


def _ack_for_slot(slot: str) -> Column:
    return when(col("slot") == slot, col("ack"))


def reconcile(calls: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the provider's queue status for each actual call and slot in which its number was sent."""
    matched = lookup_join(
        calls.filter("actual_call"), get_latest_acks(responses), CALL_KEY, "inner"
    )
    slot_acks = (
        struct(lit(s).alias("slot"), col(f"{s}_ack").alias("ack"))
        for s in programme.SLOTS
    )
    return (
        matched.select("uuid", inline(array(*slot_acks)))
        .filter(col("ack").isNotNull())
        .select(
            "uuid",
            "slot",
            "ack.batch_id",
            col("ack.at_queued").alias("queued"),
            col("ack.at_queue_status").alias("queue_status"),
        )
    )


def with_latest_ack(
    dialled_calls: DataFrame, responses: DataFrame, applied_acks: DataFrame, slot: str
) -> DataFrame:
    """Add ``<slot>_ack`` to each dialled call: its number's latest ack across ``responses`` and ``applied_acks``."""
    ack_col = f"{slot}_ack"
    new_acks = extract_phone_acks(
        parse_replies(responses.filter(col("slot") == slot))
    ).select(*CALL_KEY, "ack")
    latest_acks = (
        applied_acks.select(*CALL_KEY, ack_col)
        .union(new_acks)
        .groupBy(*CALL_KEY)
        .agg(F.max(ack_col).alias(ack_col))
    )
    return lookup_join(dialled_calls, latest_acks, CALL_KEY)
