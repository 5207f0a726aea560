"""Reshards a stored corpus with minimal data movement.

A minimum-cost flow from the old shard sizes to the new shard quotas determines how many bytes move between shards.
Each transfer maps to a contiguous range of slots. Only files that lose rows are rewritten, without shuffling their
texts; the new layout references all other files in place. The old layout is never modified or deleted.
"""

import re
from collections import Counter
from collections.abc import Callable, Hashable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate, pairwise, permutations
from typing import NamedTuple
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    floor,
    lit,
    octet_length,
    struct,
    zeroifnull,
)
from pyspark.sql.types import StructType

from ringbook.errors import RingbookError
from ringbook.functions.logic import named
from ringbook.llm.corpus import checkpoint_to_parquet
from ringbook.llm.flow import Arc, min_cost_max_flow
from ringbook.staging import stage

# Cumulative byte offsets are computed in blocks of this many slots, so that no task has to sort a whole shard.
BLOCK_SLOTS = 4096

# Moving a byte to another shard costs 2, plus 1 across zones, so avoiding a cross-zone move never justifies an extra move.
_MOVE_COST, _ZONE_COST = 2, 1

_FILES_SCHEMA = pa.schema(
    {"path": pa.string(), "shard": pa.int32(), "rewritten": pa.bool_()}
)
_GLOB_METACHARACTERS = re.compile(r"[\\*?\[\]{}]")


def row_size() -> Column:
    """Return a document's size in a shard: the UTF-8 byte length of its ``text`` plus 8 bytes for its id."""
    return zeroifnull(octet_length("text")).cast("long") + 8


class Transfer(NamedTuple):
    """An assignment of ``n_bytes`` from shard ``old`` to shard ``new``. No data moves if the two are equal."""

    old: int
    new: int
    n_bytes: int


def plan_transfers(
    sizes: Mapping[int, int],
    capacities: Sequence[float],
    zone_of: Callable[[int], Hashable] = lambda shard: 0,
) -> list[Transfer]:
    """Plan transfers that fill the new shards in proportion to capacity, minimizing bytes moved, then cross-zone bytes.

    Transfers are grouped by old shard, starting with the bytes that stay in place.
    """
    if not any(capacities) or min(capacities) < 0:
        raise RingbookError("capacities must not be negative, and one must be positive")
    total = sum(sizes.values())
    prefix_sums = list(accumulate(map(Fraction, capacities), initial=0))
    quotas = [
        total * high // prefix_sums[-1] - total * low // prefix_sums[-1]
        for low, high in pairwise(prefix_sums)
    ]
    # Route moves through one node per zone to avoid an arc for every pair of shards.
    zones = dict.fromkeys(map(zone_of, [*sorted(sizes), *range(len(quotas))]))
    arcs = [
        Arc(("zone", a), ("zone", b), total, _ZONE_COST)
        for a, b in permutations(zones, 2)
    ]
    for shard, size in sorted(sizes.items()):
        arcs.append(Arc("source", ("old", shard), size))
        arcs.append(Arc(("old", shard), ("zone", zone_of(shard)), size, _MOVE_COST))
    for shard, quota in enumerate(quotas):
        arcs += [
            Arc(tail, ("new", shard), quota)
            for tail in (("old", shard), ("zone", zone_of(shard)))
        ]
        arcs.append(Arc(("new", shard), "sink", quota))
    transfers = (
        Transfer(path[0][1], path[-1][1], flow)
        for flow, path in min_cost_max_flow(arcs, "source", "sink")
    )
    return sorted(
        transfers,
        key=lambda transfer: (transfer.old, transfer.old != transfer.new, transfer.new),
    )


class ShardFile(NamedTuple):
    """A Parquet file in a shard. Unless it was ``rewritten``, it has no slot column and its row indices are the slots."""

    path: str
    shard: int
    rewritten: bool


@dataclass(frozen=True)
class Layout:
    """The files of a sharded corpus with schema ``columns``. Within each shard, slots are contiguous and start at 0."""

    spark: SparkSession
    columns: StructType
    files: list[ShardFile]

    @classmethod
    def of_table(cls, spark: SparkSession, location: str) -> "Layout":
        """Build a layout from an unpartitioned Parquet table, with one shard per file in file name order."""
        df = spark.read.parquet(location)
        files = [
            ShardFile(path, shard, False)
            for shard, path in enumerate(_list_file_paths(df))
        ]
        return cls(spark, df.drop("shard", "slot").schema, files)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Layout":
        """Load the layout from the manifest that ``reshard`` wrote to ``folder``."""
        manifest = spark.read.parquet(f"{folder}/manifest")
        files = sorted(ShardFile(*row) for row in manifest.drop("columns").collect())
        return cls(spark, manifest.schema["columns"].dataType, files)

    def read(self) -> DataFrame:
        """Read all documents with their ``shard`` and ``slot``."""
        return self.placed(self.files).select("row.*", "shard", "slot")

    def placed(self, files: list[ShardFile]) -> DataFrame:
        """Read the ``path``, ``shard``, ``slot`` and ``row`` struct of each document in the given files."""

        def scan(rewritten: bool) -> DataFrame:
            paths = (
                unquote(file.path) for file in files if file.rewritten == rewritten
            )
            schema = (
                StructType([*self.columns]).add("slot", "long")
                if rewritten
                else self.columns
            )
            df = self.spark.read.schema(schema).parquet(
                *(_GLOB_METACHARACTERS.sub(r"\\\g<0>", path) for path in paths)
            )
            metadata = df.metadataColumn("_metadata")
            row = struct(*map(named, self.columns.names))
            return df.select(
                metadata.file_path, "slot" if rewritten else metadata.row_index, row
            )

        rows = (
            scan(rewritten=False)
            .union(scan(rewritten=True))
            .toDF("path", "slot", "row")
        )
        return rows.join(
            _create_lookup_df(self.spark, files, _FILES_SCHEMA), "path"
        ).drop("rewritten")


def reshard(
    layout: Layout,
    capacities: Sequence[float],
    folder: str,
    zone_of: Callable[[int], Hashable] = lambda shard: 0,
) -> Layout:
    """Rebalance a layout into shards 0 to n - 1, sized in proportion to ``capacities``, writing only to a new ``folder``.

    A row is assigned to the transfer that contains its byte midpoint, so a shard deviates from its quota by at most
    half a row at each end of a slot range. Rows that do not move keep their slots. The manifest is written only if
    the run completes.

    Every row is placed exactly once, regardless of its id. Duplicate texts are not co-located, since they could fill
    many shards. Null text counts as zero bytes, and long texts are never split. Other columns are preserved, except
    ``shard`` and ``slot``, which are overwritten. An empty table produces a layout with no files.
    """
    spark = layout.spark
    sizes_df = (
        layout.placed(layout.files)
        .select("path", "shard", "slot", "row.text")
        .withColumn("size", row_size())
    )
    sizes_df = checkpoint_to_parquet(
        sizes_df.drop("text").withColumn("block", floor(col("slot") / BLOCK_SLOTS)),
        "row-sizes",
    )
    shard_sizes = Counter()
    row_counts = Counter()
    last_slots = {}
    for path, shard, size, count, last_slot in (
        sizes_df.groupBy("path", "shard")
        .agg(F.sum("size"), F.count("*"), F.max("slot"))
        .collect()
    ):
        shard_sizes[shard] += size
        row_counts[shard] += count
        last_slots[path] = last_slot

    transfers = plan_transfers(shard_sizes, capacities, zone_of)
    moves = _plan_slot_moves(
        transfers, _find_first_slots(sizes_df, transfers), row_counts
    )
    retained_counts = Counter(
        {move.shard: move.end for move in moves if move.shard == move.new}
    )
    reused_files = [
        file
        for file in layout.files
        if last_slots[file.path] < retained_counts[file.shard]
    ]
    files = reused_files + _rewrite_shard_files(
        layout, sorted({*layout.files} - {*reused_files}), moves, f"{folder}/rows"
    )
    manifest = _create_lookup_df(spark, files, _FILES_SCHEMA).withColumn(
        "columns", lit(None).cast(layout.columns)
    )
    manifest.coalesce(1).write.parquet(f"{folder}/manifest")
    return Layout(spark, layout.columns, sorted(files))


class _SlotMove(NamedTuple):
    """A move of the slots ``[first, end)`` from ``shard`` to shard ``new``, adding ``shift`` to each slot."""

    shard: int
    first: int
    end: int
    new: int
    shift: int


def _list_file_paths(df: DataFrame) -> list[str]:
    return sorted(
        row[0]
        for row in df.select(df.metadataColumn("_metadata").file_path)
        .distinct()
        .collect()
    )


def _create_lookup_df(
    spark: SparkSession, rows: Sequence[tuple], schema: pa.Schema
) -> DataFrame:
    """Create a lookup DataFrame of files or transfers, which is broadcast in joins if its measured size is small."""
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return stage(spark.createDataFrame(table)).join_side


def _find_first_slots(sizes_df: DataFrame, transfers: list[Transfer]) -> dict[int, int]:
    """Map each transfer's index to the first slot whose byte midpoint is at or after the transfer's start offset."""
    offsets, split_points = Counter(), []
    for index, transfer in enumerate(transfers):
        split_points.append((index, transfer.old, offsets[transfer.old]))
        offsets[transfer.old] += transfer.n_bytes
    split_points = _create_lookup_df(
        sizes_df.sparkSession,
        split_points,
        pa.schema(dict.fromkeys(["number", "shard", "cut"], pa.int64())),
    )

    size, cut = col("size"), col("cut")
    blocks = sizes_df.groupBy("shard", "block").agg(F.sum(size).alias("size"))
    blocks = blocks.withColumn(
        "start", F.sum(size).over(Window.partitionBy("shard").orderBy("block")) - size
    )
    split_blocks = (
        blocks.join(split_points, "shard")
        .withColumn("cut", cut - col("start"))
        .filter((cut >= 0) & (cut < size))
    )
    rows = sizes_df.join(
        stage(split_blocks.select("number", "shard", "block", "cut")).join_side,
        ["shard", "block"],
    )
    rows = rows.withColumn(
        "middle",
        F.sum(size).over(Window.partitionBy("number").orderBy("slot")) - size / 2,
    )
    return dict(
        rows.groupBy("number")
        .agg(F.min("slot") + count_if(col("middle") < cut))
        .collect()
    )


def _plan_slot_moves(
    transfers: list[Transfer],
    first_slots: dict[int, int],
    row_counts: Mapping[int, int],
) -> list[_SlotMove]:
    """Convert transfers to slot ranges. In each new shard, retained rows come first, followed by incoming rows."""
    end_slots, slot_ranges = dict(row_counts), []
    for index, (old, new, _) in reversed(list(enumerate(transfers))):
        slot_ranges.append((old != new, old, first_slots[index], end_slots[old], new))
        end_slots[old] = first_slots[index]
    next_slots, moves = Counter(), []
    for _, old, first, end, new in sorted(slot_ranges):
        moves.append(_SlotMove(old, first, end, new, next_slots[new] - first))
        next_slots[new] += end - first
    return moves


def _rewrite_shard_files(
    layout: Layout, files: list[ShardFile], moves: list[_SlotMove], folder: str
) -> list[ShardFile]:
    if not files:
        return []
    moves_df = _create_lookup_df(
        layout.spark, moves, pa.schema(dict.fromkeys(_SlotMove._fields, pa.int64()))
    )
    slot = col("slot")
    rows = (
        layout.placed(files)
        .join(moves_df, "shard")
        .filter((slot >= col("first")) & (slot < col("end")))
    )
    rows = rows.select(
        "row.*", (slot + col("shift")).alias("slot"), col("new").alias("shard")
    )
    rows.write.partitionBy("shard").parquet(folder)
    paths = _list_file_paths(layout.spark.read.schema(rows.schema).parquet(folder))
    return [
        ShardFile(path, int(re.findall(r"/shard=(\d+)/", path)[-1]), True)
        for path in paths
    ]
