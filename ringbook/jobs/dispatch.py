"""Maintenance jobs for the dialler's outbox and responses, separate from the two daily runs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from ringbook import schemas
from ringbook.operators.acks import explode_entries, parse_replies
from ringbook.operators.dispatch import build_outbox_rows, get_pending_calls
from ringbook.programme import MALFORMED_RESPONSE
from ringbook.sources.store import Store


def rebuild_outbox(store: Store, origin: str) -> None:
    """Overwrite the outbox with the pending calls for all dates.

    Request numbering restarts at 0, so use this only when the dialler starts from a clean state.
    """
    store.outbox.overwrite(
        build_outbox_rows(get_pending_calls(store.ledger.read()), origin)
    )


def parse_responses(store: Store, responses: DataFrame) -> DataFrame:
    """Quarantine malformed responses, once per ``batch_id``, and return the exploded entries of the valid ones."""
    replies = parse_replies(responses)
    malformed = replies.filter("malformed").select(
        *schemas.RESPONSES.names, lit(MALFORMED_RESPONSE).alias("reason")
    )
    store.quarantine("responses").append_missing(malformed, ["batch_id"])
    return explode_entries(replies)
