"""Packed shuffle for records of a few bytes, where per-row overhead would dominate shuffle size and time.

Each task buffers many records and packs those for the same bucket into one compressed row. Spark shuffles these rows.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from ringbook.llm.arrays import find_groups
from ringbook.llm.tasks import Batches, map_groups

# Schema of packed rows. ``targets`` holds each record's destination bucket while it is in transit to a relay.
PACKED_SCHEMA = "skip long, bucket long, records binary, targets binary"

# Bytes of records that a task buffers before packing. Also the target size of a bucket.
BUCKET_BYTES = 16 << 20

# Partitioning a task's buffer directly into more buckets than this would leave too few records per packed row.
MOST_DIRECT_BUCKETS = 16_384


def make_records(dtype: np.dtype, **fields: np.ndarray | int) -> np.ndarray:
    """Build a structured array with the length of the first field. Omitted fields are zero-filled."""
    records = np.zeros(len(next(iter(fields.values()))), dtype)
    for name, values in fields.items():
        records[name] = values
    return records


def to_byte_matrix(records: np.ndarray) -> np.ndarray:
    """View the records as a byte matrix with one row per record."""
    return records.view(np.uint8).reshape(len(records), records.itemsize)


def coalesce_records(chunks: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Concatenate small record arrays into arrays of about ``BUCKET_BYTES``."""
    buffer, buffered_bytes = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        buffered_bytes += chunk.nbytes
        if buffered_bytes >= BUCKET_BYTES:
            merged = np.concatenate(buffer)
            buffer = []
            buffered_bytes = 0
            yield merged
    if buffered_bytes:
        yield np.concatenate(buffer)


@dataclass(frozen=True)
class Exchange:
    """Shuffles packed records into about ``n_buckets`` buckets.

    Large bucket counts use a two-stage shuffle. A task sends all its records for ``relay_width`` adjacent buckets
    to one relay (an intermediate bucket shared with few other tasks), which repartitions them by destination.
    """

    n_buckets: int
    relay_width: int

    @classmethod
    def for_bytes(cls, spark: SparkSession, n_bytes: float) -> "Exchange":
        """Size an exchange for ``n_bytes`` so that each bucket gets at most ``BUCKET_BYTES`` and no core is idle."""
        n_buckets = int(n_bytes // BUCKET_BYTES) + spark.sparkContext.defaultParallelism
        return cls(
            n_buckets,
            math.isqrt(n_buckets) + 1 if n_buckets > MOST_DIRECT_BUCKETS else 1,
        )

    def pack(
        self, records: np.ndarray, buckets: np.ndarray, skip: int = 0
    ) -> pa.RecordBatch:
        """Pack records into rows by bucket. The next ``skip`` calls to ``repack`` forward them without unpacking."""
        if self.relay_width == 1:
            return _pack_records(to_byte_matrix(records), buckets, skip)
        relays = (
            buckets
            - buckets % self.relay_width
            + TaskContext.get().partitionId() % self.relay_width
        )
        return _pack_records(
            to_byte_matrix(records), relays, skip, targets=buckets.astype(np.int64)
        )

    def repack(
        self,
        packed_df: DataFrame,
        dtype: np.dtype,
        transform: Callable[[np.ndarray], Batches],
    ) -> DataFrame:
        """Shuffle packed rows and transform each bucket's records, in arbitrary order, into new packed rows."""

        def transform_or_forward(bucket: pa.Table) -> Batches:
            if not (skip := bucket["skip"][0].as_py()):
                return transform(_unpack_records(bucket["records"], dtype))
            return iter(
                bucket.set_column(
                    0, "skip", pa.repeat(skip - 1, len(bucket))
                ).to_batches()
            )

        return map_groups(
            self._relayed(packed_df),
            ["skip", "bucket"],
            transform_or_forward,
            PACKED_SCHEMA,
        )

    def unpack(
        self,
        packed_df: DataFrame,
        dtype: np.dtype,
        transform: Callable[[np.ndarray], Batches],
        schema: str,
    ) -> DataFrame:
        """Shuffle packed rows and transform each bucket's records, in arbitrary order, into rows of ``schema``."""
        packed_df = self._relayed(packed_df)
        return map_groups(
            packed_df,
            ["bucket"],
            lambda rows: transform(_unpack_records(rows["records"], dtype)),
            schema,
        )

    def _relayed(self, packed_df: DataFrame) -> DataFrame:
        return (
            packed_df
            if self.relay_width == 1
            else map_groups(
                packed_df, ["skip", "bucket"], _repartition_relay, PACKED_SCHEMA
            )
        )


def _pack_records(
    records: np.ndarray,
    buckets: np.ndarray,
    skip: int,
    targets: np.ndarray | None = None,
) -> pa.RecordBatch:
    order = np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )
    buckets = buckets[order].astype(np.int64)
    starts, sizes = find_groups(buckets)
    compressor = zstandard.ZstdCompressor(level=1)

    def compress(rows: np.ndarray) -> pa.Array:
        # Transpose into byte planes so that bytes that are constant across records compress to almost nothing.
        planes = (
            rows.take(order[start : start + size], axis=0).T.tobytes()
            for start, size in zip(starts, sizes)
        )
        return pa.array(map(compressor.compress, planes), pa.binary())

    packed_targets = (
        pa.nulls(len(starts), pa.binary())
        if targets is None
        else compress(to_byte_matrix(targets))
    )
    return pa.record_batch(
        {
            "skip": np.full(len(starts), skip),
            "bucket": buckets[starts],
            "records": compress(records),
            "targets": packed_targets,
        }
    )


def _decompress_byte_planes(column: pa.ChunkedArray) -> Iterator[np.ndarray]:
    decompressor = zstandard.ZstdDecompressor()
    return (
        np.frombuffer(decompressor.decompress(value.as_buffer()), np.uint8)
        for value in column
    )


def _unpack_records(column: pa.ChunkedArray, dtype: np.dtype) -> np.ndarray:
    return np.concatenate(
        [
            planes.reshape(dtype.itemsize, -1).T.ravel()
            for planes in _decompress_byte_planes(column)
        ]
    ).view(dtype)


def _repartition_relay(relay: pa.Table) -> Batches:
    """Repack a relay's records by destination bucket. Forwarded rows are already partitioned and pass through."""
    is_partitioned = pc.field("targets").is_null()
    yield from relay.filter(is_partitioned).to_batches()
    if len(relay := relay.filter(~is_partitioned)):
        targets = _unpack_records(relay["targets"], np.dtype(np.int64))
        n_bytes = sum(
            zstandard.frame_content_size(value.as_buffer())
            for value in relay["records"]
        )
        records = _unpack_records(
            relay["records"], np.dtype(f"V{n_bytes // len(targets)}")
        )
        yield _pack_records(to_byte_matrix(records), targets, relay["skip"][0].as_py())
