"""Shared defaults and helpers for the named queries."""

from datetime import date, timedelta

from ringbook.sources.inputs import InputTables
from ringbook.sources.store import Store

# Default query parameters. The origin phone number and the audio URL are placeholders.
RUN_DATE = date(2024, 1, 15)
DAY_BEFORE = RUN_DATE - timedelta(days=1)
ORIGIN = "+000"
AUDIO_URL = "https://example.invalid/audio/"


def create_scratch_store(inputs: InputTables) -> Store:
    """Create a scratch store whose ledger is a copy of the ``calls`` input table."""
    return Store.scratch(inputs.spark, inputs["calls"])
