"""Pack token ids into training sequences with best-fit decreasing (Ding et al., "Fewer Truncations", 2024).

Only documents longer than the sequence length are split. Segments are repartitioned evenly into shards of a few
thousand sequences, each packed by one task. At that size, padding overhead is close to that of packing the whole
corpus at once.
"""

from collections import defaultdict
from dataclasses import dataclass
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    lit,
    octet_length,
    sequence,
    spark_partition_id,
    substring,
    zeroifnull,
)
from tokenizers import Tokenizer

from ringbook.errors import RingbookError
from ringbook.llm.arrays import expand_ranges, lengths_to_offsets
from ringbook.llm.bpe import encode
from ringbook.llm.tasks import Batches, map_batches
from ringbook.llm.texts import to_binary_array, to_utf8_buffer

# Target bytes of input text per shard, and the fixed overhead added to each document's size.
SHARD_BYTES, _BYTES_PER_DOCUMENT = 16 << 20, 64

_TOKENS_PER_BATCH = 1 << 19

_SEQUENCES_SCHEMA = (
    "sequence long, ids binary, position_ids binary, cu_seqlens array<int>, doc_ids array<long>, "
    "doc_offsets array<long>"
)


class _FreeSpaceTree:
    """Index of open bins by free space, backed by a segment tree storing the maximum free space in each range."""

    def __init__(self, capacity: int) -> None:
        self._leaves = 1 << capacity.bit_length()
        self._largest = [0] * (2 * self._leaves)
        self._bins: dict[int, list[int]] = defaultdict(list)

    def add(self, number: int, free_space: int) -> None:
        self._bins[free_space].append(number)
        self._set(free_space, free_space)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fit bin for ``length`` and return its index and free space, or None if no bin fits."""
        if self._largest[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._largest[2 * node] < length)
        free_space = node - self._leaves
        bin_index = self._bins[free_space].pop()
        if not self._bins[free_space]:
            self._set(free_space, 0)
        return bin_index, free_space

    def _set(self, free_space: int, value: int) -> None:
        node = self._leaves + free_space
        while node and self._largest[node] != value:
            self._largest[node] = value
            node, value = node // 2, max(value, self._largest[node ^ 1])


def best_fit_decreasing(lengths: list[int], capacity: int) -> list[list[int]]:
    """Return the item indices in each bin, placing items longest first into the fullest bin with enough space."""
    open_bins, bins = _FreeSpaceTree(capacity), []
    for item in sorted(range(len(lengths)), key=lambda item: -lengths[item]):
        bin_index, free_space = open_bins.take_tightest(lengths[item]) or (
            len(bins),
            capacity,
        )
        if bin_index == len(bins):
            bins.append([])
        bins[bin_index].append(item)
        open_bins.add(bin_index, free_space - lengths[item])
    return bins


@dataclass(frozen=True)
class SequenceFormat:
    """Format of packed sequences of ``length`` token ids. ``end_id`` is both the end-of-document and padding token."""

    tokenizer_file: str
    length: int
    end_id: int
    id_type: np.dtype

    @classmethod
    def of(
        cls, tokenizer_file: str, length: int = 2048, end_token: str = "<|endoftext|>"
    ) -> "SequenceFormat":
        """Build the format for a tokenizer, using 16-bit ids where possible and 32-bit ids otherwise."""
        tokenizer = Tokenizer.from_file(tokenizer_file)
        if (end_id := tokenizer.token_to_id(end_token)) is None:
            raise RingbookError(f"{tokenizer_file} has no token {end_token}")
        id_type = np.dtype(
            "<u2" if max(tokenizer.get_vocab_size(), length) <= 1 << 16 else "<u4"
        )
        return cls(tokenizer_file, length, end_id, id_type)

    def matrix(self, column: pa.Array) -> np.ndarray:
        """Decode a binary ``ids`` or ``position_ids`` column into a matrix with one sequence per row."""
        return to_utf8_buffer(column)[0].view(self.id_type).reshape(-1, self.length)


def pack_sequences(docs_df: DataFrame, form: SequenceFormat) -> DataFrame:
    """Tokenize each full ``text``, append the end token and pack the result. Every token is in exactly one sequence.

    Each output row is one ``sequence`` of a ``shard``. ``ids`` and ``position_ids`` are little-endian binary arrays;
    positions restart at 0 for each segment and are 0 in the padding. ``cu_seqlens`` holds the cumulative segment
    lengths, starting at 0. ``doc_ids`` and ``doc_offsets`` give each segment's source document and token offset.

    Every input row is packed, including duplicates and rows with a null id. A null or empty text produces only the end
    token. Ties between equal-length segments are broken by id and offset. Other columns are ignored.
    """
    total_bytes = (
        docs_df.agg(
            F.sum(zeroifnull(octet_length("text")) + _BYTES_PER_DOCUMENT)
        ).first()[0]
        or 0
    )
    bytes_per_id = form.id_type.itemsize
    ids_with_eos = concat("ids", lit(np.array(form.end_id, form.id_type).tobytes()))
    encoded_df = encode(docs_df, form.tokenizer_file, id_type=form.id_type).select(
        "doc_id", ids_with_eos.alias("ids")
    )
    offsets = sequence(
        lit(0), (F.length("ids") / bytes_per_id).cast("int") - 1, lit(form.length)
    )
    segments_df = encoded_df.withColumn("offset", explode(offsets)).select(
        col("doc_id").cast("long"),
        col("offset").cast("long"),
        substring(
            "ids", col("offset") * bytes_per_id + 1, form.length * bytes_per_id
        ).alias("ids"),
    )
    # Round-robin repartitioning spreads even exact duplicates, and Spark sorts first so retries are deterministic.
    sequences_df = map_batches(
        segments_df.repartition(total_bytes // SHARD_BYTES + 1),
        partial(_pack_shard, form),
        _SEQUENCES_SCHEMA,
    )
    return sequences_df.select(spark_partition_id().alias("shard"), "*")


def write_sequences(
    docs_df: DataFrame, form: SequenceFormat, output_dir: str
) -> DataFrame:
    """Write the output of ``pack_sequences`` to a new directory, one Parquet file per shard, and read it back."""
    sequences_df = pack_sequences(docs_df, form)
    sequences_df.write.option("compression", "zstd").parquet(output_dir)
    return docs_df.sparkSession.read.schema(sequences_df.schema).parquet(output_dir)


def _pack_shard(form: SequenceFormat, batches: Batches) -> Batches:
    if not (input_batches := list(batches)):
        return
    segments = pa.Table.from_batches(input_batches).sort_by(
        [(name, "ascending") for name in ("doc_id", "offset", "ids")]
    )
    doc_ids, doc_offsets, ids = (column.combine_chunks() for column in segments.columns)
    lengths = np.diff(to_utf8_buffer(ids)[1]) // form.id_type.itemsize
    n_emitted = 0
    for bins in batched(
        best_fit_decreasing(lengths.tolist(), form.length),
        _TOKENS_PER_BATCH // form.length + 1,
    ):
        segment_indices = np.concatenate(bins)
        cu_seqlens = [lengths_to_offsets(lengths[bin_items]) for bin_items in bins]
        is_token = np.arange(form.length) < np.array([ends[-1:] for ends in cu_seqlens])
        token_ids = np.full(is_token.shape, form.end_id, form.id_type)
        position_ids = np.zeros(is_token.shape, form.id_type)
        token_ids[is_token] = to_utf8_buffer(ids.take(segment_indices))[0].view(
            form.id_type
        )
        position_ids[is_token] = expand_ranges(
            np.zeros_like(segment_indices), lengths[segment_indices]
        )
        row_offsets = np.arange(len(bins) + 1)
        bin_offsets = lengths_to_offsets([len(bin_items) for bin_items in bins])
        yield pa.record_batch(
            {
                "sequence": n_emitted + row_offsets[:-1],
                "ids": to_binary_array(token_ids, row_offsets * form.length),
                "position_ids": to_binary_array(
                    position_ids, row_offsets * form.length
                ),
                "cu_seqlens": pa.array(cu_seqlens).cast(pa.list_(pa.int32())),
                "doc_ids": pa.ListArray.from_arrays(
                    bin_offsets, doc_ids.take(segment_indices)
                ),
                "doc_offsets": pa.ListArray.from_arrays(
                    bin_offsets, doc_offsets.take(segment_indices)
                ),
            }
        )
        n_emitted += len(bins)
