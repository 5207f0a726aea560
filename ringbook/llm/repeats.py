"""Exact substring deduplication using a range-partitioned suffix sort.

1. Count anchor hashes (see ``suffixes``). A suffix with a unique anchor cannot be a duplicate and is pruned.
2. Range-partition the remaining suffixes by their leading bytes, using splitters sampled from the corpus.
3. Sort each bucket with multikey quicksort. Among equal adjacent suffixes, all but the earliest are duplicates.
4. Compare the first and last suffix of each bucket across buckets, since a run of equal suffixes may span many.

Hashes are only used to prune candidates. Everything that is removed has been compared byte by byte.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import starmap

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_distinct,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    substring,
    xxhash64,
    zeroifnull,
)

from ringbook.errors import RingbookError
from ringbook.llm.arrays import mark_group_starts, hash_columns
from ringbook.llm.exchange import (
    PACKED_SCHEMA,
    Exchange,
    coalesce_records,
    make_records,
)
from ringbook.llm.suffixes import RANGE_DTYPE, SuffixChunker, extract_ranges
from ringbook.llm.tasks import Batches, map_batches
from ringbook.llm.texts import BLOCK_BYTES, iter_block_slices
from ringbook.operators.joins import lookup_join

# Target number of corpus windows per bucket, before pruning. A bucket only receives the duplicate candidates.
WINDOWS_PER_BUCKET = 1 << 20

# Above this many ranges, each range is also hash-partitioned to keep the sample and splitters under 50 MB.
MOST_RANGES, _SAMPLES_PER_RANGE = 16_384, 16

_ANCHOR_DTYPE = np.dtype([("hash", "u8"), *RANGE_DTYPE.descr])
_RANGES_SCHEMA = "array<struct<start: int, count: int>>"
_DOC_KEY = ["doc", "tie"]


def remove_duplicate_substrings(docs: DataFrame, length: int = 100) -> DataFrame:
    """Remove from each ``text`` every UTF-8 byte covered by a ``length``-byte substring that also occurs earlier.

    An occurrence is earlier if it is in a document with a smaller ``doc_id``, or at a smaller offset in the same one.
    Substrings may overlap, never cross documents, and are matched against the original input. The result has
    ``doc_id``, ``n_bytes``, ``removed`` (the maximal removed ranges, as ``start`` and ``count``) and ``kept`` (the
    remaining bytes; a range boundary may split a multi-byte character).

    Each input row produces one output row, regardless of text length. Null text is treated as empty. Null ids sort
    last, and different texts with the same id are ordered by hash. Rows with the same id and text are treated as one
    document and get the same result. Other columns are ignored.
    """
    if not 8 <= length <= 4096:
        raise RingbookError("the length of a repeat must be from 8 to 4,096 bytes")
    doc = coalesce(col("doc_id").cast("long"), lit(2**63 - 1))
    text = coalesce("text", lit("")).cast("binary")
    n_bytes, has_duplicate_ids = docs.agg(
        zeroifnull(F.sum(F.length(text))), F.count("*") > count_distinct(doc)
    ).first()
    # If ids are unique, use a constant tiebreaker, which takes no space in the shuffles.
    tiebreaker = xxhash64(text) if has_duplicate_ids else lit(0).cast("long")
    texts = docs.select(
        "doc_id", doc.alias("doc"), tiebreaker.alias("tie"), text.alias("text")
    )
    chunker = SuffixChunker(length)
    exchange = Exchange.for_bytes(docs.sparkSession, n_bytes * 100 / length)
    eligible_df = texts.filter(F.length("text") >= length)
    n_windows = F.length("text") - length + 1

    def join_to_texts(ranges: DataFrame, extra: int, how: str) -> DataFrame:
        merged = exchange.unpack(
            ranges,
            RANGE_DTYPE,
            partial(_merge, extra),
            f"doc long, tie long, ranges {_RANGES_SCHEMA}",
        )
        return lookup_join(texts, merged, _DOC_KEY, how)

    full_range_df = eligible_df.withColumn(
        "ranges", array(_range_struct(lit(0), n_windows))
    )
    anchors = map_batches(
        full_range_df, partial(_emit_anchors, chunker, exchange), PACKED_SCHEMA
    )
    candidates = join_to_texts(
        exchange.repack(
            anchors, _ANCHOR_DTYPE, partial(_find_duplicate_anchors, exchange)
        ),
        0,
        "inner",
    )

    splitters = docs.sparkSession.sparkContext.broadcast(
        _sample_range_bounds(eligible_df, n_windows, chunker, n_bytes)
    )
    duplicates = map_batches(
        candidates, partial(_emit_suffix_chunks, splitters, exchange), PACKED_SCHEMA
    )
    duplicates = exchange.repack(
        duplicates, chunker.dtype, partial(_sort_bucket, chunker, exchange)
    )
    duplicates = exchange.repack(
        duplicates, chunker.dtype, partial(_compare_boundaries, chunker, exchange)
    )
    # Both joins are in the same plan and read the same columns, so Spark shuffles the texts only once.
    annotated_df = join_to_texts(duplicates, length - 1, "left")
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_bytes long, removed {_RANGES_SCHEMA}, kept binary"
    return map_batches(annotated_df, _remove_ranges, schema)


def _range_struct(start: Column, count: Column) -> Column:
    return struct(start.cast("int").alias("start"), count.alias("count"))


def _iter_range_blocks(
    batches: Batches, length: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the window ``ranges`` of all texts in bounded-size blocks, as concatenated bytes and segment metadata."""
    parts, segments, size = [], [], 0
    for row in (
        row
        for batch in batches
        for block in iter_block_slices(batch["text"])
        for row in batch[block].to_pylist()
    ):
        for range_start, count in map(dict.values, row["ranges"]):
            for start in range(range_start, range_start + count, BLOCK_BYTES):
                n_windows = min(BLOCK_BYTES, range_start + count - start)
                if parts and size + n_windows > BLOCK_BYTES:
                    yield np.frombuffer(b"".join(parts), np.uint8), np.array(
                        segments, RANGE_DTYPE
                    )
                    parts, segments, size = [], [], 0
                parts.append(row["text"][start : start + n_windows + length - 1])
                segments.append((row["doc"], row["tie"], start, n_windows))
                size += len(parts[-1])
    if parts:
        yield np.frombuffer(b"".join(parts), np.uint8), np.array(segments, RANGE_DTYPE)


def _pack_by_document(
    ranges: np.ndarray, exchange: Exchange, skip: int = 0
) -> pa.RecordBatch:
    return exchange.pack(
        ranges, hash_columns(ranges["doc"], ranges["tie"]) % exchange.n_buckets, skip
    )


def _mark_first_and_duplicated(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: one record per distinct hash, and all records whose hash occurs more than once."""
    order = np.argsort(hashes)
    is_first, is_duplicated = np.empty((2, len(order)), bool)
    is_first[order] = is_group_start = mark_group_starts(hashes[order])
    is_duplicated[order] = ~(is_group_start & np.roll(is_group_start, -1))
    return is_first, is_duplicated


def _emit_anchors(
    pieces: SuffixChunker, exchange: Exchange, batches: Batches
) -> Batches:
    """Emit anchors for counting, deduplicating them map-side so that frequent anchors do not skew a bucket."""

    def iter_anchors() -> Iterator[np.ndarray]:
        for block in _iter_range_blocks(batches, pieces.depth):
            ranges, _, _, hashes = pieces.locate(*block)
            yield make_records(
                _ANCHOR_DTYPE,
                hash=hashes,
                **{name: ranges[name] for name in RANGE_DTYPE.names},
            )

    for anchors in coalesce_records(iter_anchors()):
        is_first, is_duplicated = _mark_first_and_duplicated(anchors["hash"].copy())
        yield _pack_by_document(
            extract_ranges(anchors.compress(is_duplicated)), exchange, skip=1
        )
        anchors = anchors.compress(is_first)
        buckets = (anchors["hash"] >> 32) % exchange.n_buckets
        anchors["hash"] &= 0xFFFFFFFF
        yield exchange.pack(anchors, buckets)


def _find_duplicate_anchors(exchange: Exchange, anchors: np.ndarray) -> Batches:
    yield _pack_by_document(
        extract_ranges(
            anchors.compress(_mark_first_and_duplicated(anchors["hash"].copy())[1])
        ),
        exchange,
    )


def _merge(extra: int, ranges: np.ndarray) -> Batches:
    """Extend each range by ``extra``, merge overlapping or adjacent ranges, and yield one row per document."""
    ranges = ranges.take(np.lexsort([ranges["start"], ranges["tie"], ranges["doc"]]))
    is_doc_start = mark_group_starts(ranges["doc"], ranges["tie"])
    starts = (np.cumsum(is_doc_start) << 32) + ranges["start"]
    max_ends = np.maximum.accumulate(starts + ranges["count"] + extra)
    is_run_start = np.append(True, starts[1:] > max_ends[:-1])
    counts = (max_ends[np.roll(is_run_start, -1)] - starts[is_run_start]).astype(
        np.int32
    )
    runs = pa.StructArray.from_arrays(
        [ranges["start"][is_run_start], counts], ["start", "count"]
    )
    runs_by_doc = pa.ListArray.from_arrays(
        np.flatnonzero(np.append(is_doc_start[is_run_start], True)), runs
    )
    yield pa.record_batch(
        {name: ranges[name][is_doc_start] for name in _DOC_KEY}
        | {"ranges": runs_by_doc}
    )


@dataclass(frozen=True)
class _RangePartitioner:
    """Range-partitions suffix chunks by the sorted single-window ``bounds``, hashing each range into ``lanes`` buckets.

    A splitter includes its window's position, so it can fall between equal windows and split a run of any length.
    """

    pieces: SuffixChunker
    bounds: np.ndarray
    lanes: int

    def route(self, pieces: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield chunks with their bucket ids.

        A chunk that shares its anchor with a splitter may straddle that boundary, so it is routed window by window.
        """
        anchors = self.pieces.hashes(pieces, self.pieces.anchor_bytes)
        may_straddle = np.isin(
            anchors, self.pieces.hashes(self.bounds, self.pieces.anchor_bytes)
        )
        yield self._place(pieces[~may_straddle], anchors[~may_straddle])
        chunk_batches = np.array_split(
            pieces[may_straddle], may_straddle.sum() // 1024 + 1
        )
        for windows in coalesce_records(map(self.pieces.split, chunk_batches)):
            yield self._place(
                windows, self.pieces.hashes(windows, self.pieces.key_bytes)
            )

    def _place(
        self, pieces: np.ndarray, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        range_ids = np.searchsorted(
            _as_byte_strings(self.bounds), _as_byte_strings(pieces)
        )
        return pieces, range_ids * self.lanes + (hashes % self.lanes).astype(np.int64)


def _as_byte_strings(records: np.ndarray) -> np.ndarray:
    return records.view(f"S{records.itemsize}")


def _sample_range_bounds(
    texts: DataFrame, n_windows: Column, pieces: SuffixChunker, n_bytes: int
) -> _RangePartitioner:
    """Sample windows at a fixed stride from a hashed per-document offset, and pick evenly spaced ones as splitters."""
    n_buckets = (
        n_bytes // WINDOWS_PER_BUCKET
        + texts.sparkSession.sparkContext.defaultParallelism
    )
    buckets_per_range = math.ceil(n_buckets / MOST_RANGES)
    n_samples = n_buckets // buckets_per_range * _SAMPLES_PER_RANGE
    stride = lit(n_bytes // n_samples + 1).cast("long")
    offset = pmod(xxhash64(*_DOC_KEY), stride)
    starts = sequence(offset, (n_windows - 1).cast("long"), stride)
    sample_df = texts.filter(offset < n_windows).select(
        *_DOC_KEY, "text", explode(starts).alias("start")
    )
    # Duplicate rows yield identical windows, so deduplicate them to avoid inflating the sample.
    sample_df = sample_df.withColumn(
        "text", substring("text", col("start").cast("int") + 1, pieces.depth)
    ).distinct()
    sample_df = sample_df.withColumn("ranges", array(_range_struct(lit(0), lit(1))))

    def serialize_windows(batches: Batches) -> Batches:
        for block in _iter_range_blocks(batches, pieces.depth):
            yield pa.record_batch({"windows": [pieces.read(*block).tobytes()]})

    sample = b"".join(
        row.windows
        for row in map_batches(sample_df, serialize_windows, "windows binary").collect()
    )
    sample = np.unique(_as_byte_strings(np.frombuffer(sample, pieces.dtype)))
    return _RangePartitioner(
        pieces,
        sample[_SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE].copy().view(pieces.dtype),
        buckets_per_range,
    )


def _emit_suffix_chunks(
    splitters: Broadcast, exchange: Exchange, batches: Batches
) -> Batches:
    """Range-partition the candidate suffixes, deduplicating equal chunks map-side and keeping the earliest."""
    chunker = splitters.value.pieces
    for chunks in coalesce_records(
        chunker.read(*block) for block in _iter_range_blocks(batches, chunker.depth)
    ):
        distinct, duplicates = chunker.sort(chunks)
        yield _pack_by_document(duplicates, exchange, skip=2)
        yield from starmap(exchange.pack, splitters.value.route(distinct))


def _sort_bucket(
    pieces: SuffixChunker, exchange: Exchange, bucket: np.ndarray
) -> Batches:
    distinct, duplicates = pieces.sort(bucket)
    yield _pack_by_document(
        np.concatenate([duplicates, pieces.later_windows(distinct)]), exchange, skip=1
    )
    boundary_chunks = distinct.take([0, -1])
    yield exchange.pack(
        boundary_chunks,
        pieces.hashes(boundary_chunks, pieces.key_bytes) % exchange.n_buckets,
    )


def _compare_boundaries(
    pieces: SuffixChunker, exchange: Exchange, outermost: np.ndarray
) -> Batches:
    yield _pack_by_document(pieces.sort(outermost)[1], exchange)


def _remove_ranges(batches: Batches) -> Batches:
    for sub_batch in (
        batch[block]
        for batch in batches
        for block in iter_block_slices(batch["text"], 8 * BLOCK_BYTES)
    ):
        texts = sub_batch["text"].to_pylist()
        removed = sub_batch["ranges"].fill_null([])
        kept = []
        for text, runs in zip(texts, removed.to_pylist()):
            kept_starts = [0, *(run["start"] + run["count"] for run in runs)]
            kept_ends = [*(run["start"] for run in runs), len(text)]
            kept.append(
                b"".join(text[start:end] for start, end in zip(kept_starts, kept_ends))
            )
        columns = [
            sub_batch["doc_id"],
            pa.array(map(len, texts)),
            removed,
            pa.array(kept),
        ]
        yield pa.record_batch(columns, ["doc_id", "n_bytes", "removed", "kept"])
