"""Checkpointed intermediate results that survive executor loss, with statistics collected in the same pass."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, collect_set, xxhash64
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from ringbook.operators.joins import split_by_bloom_filter
from ringbook.session import get_checkpoint_dir

# Maximum measured size at which rows are broadcast instead of shuffled.
BROADCAST_BYTES = 64 << 20

# Per-value overhead in a hash table, excluding variable-length data.
_FIELD_BYTES = 12


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the session's shared checkpoint directory."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_checkpoint_dir(rows.sparkSession))
    return rows.checkpoint()


@dataclass(frozen=True)
class StagedRows:
    """Checkpointed ``rows`` with their count, size in bytes, distinct dates and extra aggregates (``totals``)."""

    rows: DataFrame
    count: int
    size: int
    dates: list[date]
    totals: dict[str, Any]

    @property
    def is_small(self) -> bool:
        """Whether the rows are small enough to broadcast."""
        return self.size <= BROADCAST_BYTES

    @property
    def join_side(self) -> DataFrame:
        """The rows to use in a join, with a broadcast hint if they are small enough."""
        return broadcast(self.rows) if self.is_small else self.rows

    def other_side(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Prepare ``df`` for an inner join with ``join_side``, pre-filtering it if the join needs a shuffle."""
        return df if self.is_small else self.narrow(df, keys)

    def narrow(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Pre-filter ``df`` to the keys present in the staged rows, without shuffling it. Matching is null-safe.

        This is only an optimisation. If the staged rows are too large to broadcast, a Bloom filter is used and some
        unmatched rows remain.
        """
        if not self.is_small:
            return split_by_bloom_filter(df, self.rows, keys)[0]
        key_hash = xxhash64(*keys)
        return df.join(
            broadcast(self.rows.select(key_hash.alias("_wanted"))),
            key_hash == col("_wanted"),
            "semi",
        )


def stage(rows: DataFrame, **totals: Column) -> StagedRows:
    """Checkpoint ``rows`` and collect statistics in the same pass. ``totals`` must be aggregates of bounded size."""
    size_exprs = [
        expr
        for field in rows.schema
        for expr in _byte_size_exprs(f"`{field.name}`", field.dataType)
    ]
    metric_exprs = {
        "_count": F.count("*"),
        "_size": F.expr(f"sum({' + '.join(size_exprs)})"),
        **totals,
    }
    if "date" in rows.columns:
        # Safe to collect: the number of distinct dates stays small regardless of row count.
        metric_exprs["_dates"] = collect_set("date")
    observation = Observation()
    checkpointed = checkpoint(
        rows.observe(
            observation, *(expr.alias(name) for name, expr in metric_exprs.items())
        )
    )
    metrics = observation.get
    return StagedRows(
        rows=checkpointed,
        count=metrics["_count"],
        size=metrics["_size"] or 0,
        dates=sorted(metrics.get("_dates", [])),
        totals={name: metrics[name] for name in totals},
    )


def _byte_size_exprs(column: str, dtype: DataType) -> list[str]:
    """Build SQL expressions that estimate the size in bytes of a column's values, one per leaf field."""
    if isinstance(dtype, StructType):
        return [
            expr
            for field in dtype
            for expr in _byte_size_exprs(f"{column}.`{field.name}`", field.dataType)
        ]
    if isinstance(dtype, StringType | BinaryType | ArrayType | MapType):
        return [f"{_FIELD_BYTES}L + zeroifnull(octet_length(string({column})))"]
    return [f"{_FIELD_BYTES}L"]
