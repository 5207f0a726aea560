"""Build the outbox of numbers for a dialler to send to the telephony provider."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    ceil,
    col,
    explode,
    greatest,
    lit,
    pmod,
    xxhash64,
    zeroifnull,
)

from ringbook import schemas
from ringbook.functions.ledger import awaits_first_attempt, needs_retry
from ringbook.functions.logic import true_condition_names
from ringbook.programme import AFTERNOON, MORNING

NUMBERS_PER_REQUEST = 500


def get_pending_calls(calls: DataFrame) -> DataFrame:
    """Return one row per actual call and slot that has yet to be dialled."""
    pending_slots = true_condition_names(
        {MORNING: awaits_first_attempt(), AFTERNOON: needs_retry()}
    )
    return calls.filter("actual_call").select(
        "date", explode(pending_slots).alias("slot"), "uuid", "phone"
    )


def build_outbox_rows(
    pending_calls: DataFrame,
    origin: str,
    existing_outbox: DataFrame | None = None,
    numbers_per_request: int = NUMBERS_PER_REQUEST,
) -> DataFrame:
    """Batch the calls for each date and slot into requests of roughly ``numbers_per_request`` numbers.

    Batch IDs start at 0, or continue from those in ``existing_outbox``. Calls are assigned to batches by a hash
    of the phone. This keeps a number's calls in one batch, since the provider responds per number, and avoids
    sorting or shuffling the calls.
    """
    run_keys = ["date", "slot"]
    combined = pending_calls.select(
        *run_keys, "phone", lit(None).cast("int").alias("batch_id")
    )
    if existing_outbox is not None:
        combined = combined.unionByName(
            existing_outbox.select(*run_keys, "batch_id"), allowMissingColumns=True
        )
    run_stats = combined.groupBy(*run_keys).agg(
        greatest(
            ceil(approx_count_distinct("phone") / numbers_per_request), lit(1)
        ).alias("n_requests"),
        zeroifnull(F.max("batch_id") + 1).alias("first_id"),
    )
    batch_id = col("first_id") + pmod(xxhash64("phone"), col("n_requests")).cast("int")
    # Safe to broadcast: there are at most two runs per calendar day.
    return (
        pending_calls.join(broadcast(run_stats), run_keys)
        .withColumns({"batch_id": batch_id, "origin": lit(origin)})
        .select(schemas.OUTBOX.names)
    )
