"""Typed text spans, given as code point offsets with an exclusive end."""

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import array_join, concat_ws, transform

Span = tuple[int, int, str]

SPANS_SCHEMA = "array<struct<start: int, end: int, kind: string>>"

_ARROW_SPANS_TYPE = pa.list_(
    pa.struct({"start": pa.int32(), "end": pa.int32(), "kind": pa.string()})
)


def spans_to_arrow(
    spans_by_row: Iterable[list[Span]], kinds: tuple[str, ...]
) -> pa.Array:
    """Convert per-text spans to an Arrow list array, sorting each list by start and then by the order of ``kinds``."""
    return pa.array(
        [
            sorted(spans, key=lambda span: (span[0], kinds.index(span[2])))
            for spans in spans_by_row
        ],
        _ARROW_SPANS_TYPE,
    )


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated string of ``kind:start:end``."""
    return array_join(
        transform(spans, lambda span: concat_ws(":", span.kind, span.start, span.end)),
        ",",
    )


def redact(text: str, spans: list[Span]) -> str:
    """Replace each span with ``[KIND]``. Overlapping spans share one placeholder, from the leftmost-longest span."""
    parts, cursor = [], 0
    for start, end, kind in sorted(spans, key=lambda span: (span[0], -span[1])):
        if start >= cursor:
            parts += text[cursor:start], f"[{kind.upper()}]"
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
