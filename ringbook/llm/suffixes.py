"""Depth-limited suffix sorting: chunking suffixes for the shuffle and sorting them within a bucket.

Only the first ``depth`` bytes of a suffix, its *window*, are compared. Shuffling every window would inflate the corpus
by a factor of ``depth``, so windows are grouped by their *anchor* (minimizer): the start of the substring with the
smallest hash among those two fifths as long as the window. Equal windows have equal anchors, and adjacent windows
usually share one. Those that do are shuffled as one *chunk*, which is sorted by the suffix starting at its anchor.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from ringbook.llm.arrays import (
    SpanHasher,
    mark_group_starts,
    expand_ranges,
    find_groups,
    hash_columns,
    lengths_to_offsets,
)
from ringbook.llm.exchange import to_byte_matrix, make_records

# A range of window start positions in a document. Documents are ordered by ``doc``, with ``tie`` as the tiebreaker.
RANGE_DTYPE = np.dtype([("doc", "i8"), ("tie", "i8"), ("start", "i4"), ("count", "i4")])


def multikey_quicksort(
    data: np.ndarray,
    starts: np.ndarray,
    depth: int,
    group_ids: np.ndarray | None = None,
) -> np.ndarray:
    """Rank the suffixes of ``data`` at ``starts`` by ``group_ids``, then by their first ``depth`` bytes.

    A suffix's rank is the number of given suffixes that sort before it. Uses Bentley and Sedgewick's three-way radix
    quicksort on 8-byte words. Each partition is split into the suffixes less than, equal to and greater than a random
    pivot, and only the equal ones advance to the next word. The split is vectorised across all partitions.
    ``depth`` must be at least 8.
    """
    ranks = np.zeros(len(starts), np.int64)
    if not len(starts):
        return ranks
    words = np.ndarray(len(data) - 7, ">u8", data, strides=(1,))
    indices = np.random.default_rng(0).permutation(len(starts))
    partition_ids = (
        np.zeros(len(indices), np.intp) if group_ids is None else group_ids[indices]
    )
    base_ranks = lengths_to_offsets(np.bincount(partition_ids))[:-1]
    depths = np.zeros(len(base_ranks), np.int64)
    while len(indices):
        keys = words[
            starts[indices] + np.minimum(depths, depth - 8)[partition_ids]
        ].astype(np.uint64)
        pivots = np.empty(len(base_ranks), np.uint64)
        pivots[partition_ids] = keys
        partition_ids = (
            3 * partition_ids
            + (keys >= (pivot := pivots[partition_ids]))
            + (keys > pivot)
        )
        sizes = np.bincount(partition_ids, minlength=3 * len(base_ranks)).reshape(-1, 3)
        base_ranks = (base_ranks[:, None] + sizes.cumsum(axis=1) - sizes).ravel()
        depths = (depths[:, None] + [0, 8, 0]).ravel()
        needs_split = (sizes.ravel() > 1) & (depths < depth)
        is_active = needs_split[partition_ids]
        ranks[indices[~is_active]] = base_ranks[partition_ids[~is_active]]
        indices = indices[is_active]
        partition_ids = (np.cumsum(needs_split) - 1)[partition_ids[is_active]]
        base_ranks = base_ranks[needs_split]
        depths = depths[needs_split]
    return ranks


def extract_ranges(records: np.ndarray) -> np.ndarray:
    """Return the window range of each record as a ``RANGE_DTYPE`` array."""
    return make_records(
        RANGE_DTYPE, **{name: records[name] for name in RANGE_DTYPE.names}
    )


@dataclass(frozen=True)
class SuffixChunker:
    """Builds, sorts and deduplicates chunks of ``depth``-byte windows."""

    depth: int

    @property
    def anchor_bytes(self) -> int:
        """Length of the candidate substrings hashed to select an anchor."""
        return self.depth * 2 // 5

    @property
    def longest_lead(self) -> int:
        """Maximum offset in bytes from the start of a window to its anchor."""
        return self.depth - self.anchor_bytes

    @property
    def key_bytes(self) -> int:
        """Number of leading bytes that form a record's content key. The rest store its source location."""
        return self.dtype.fields["doc"][1]

    @cached_property
    def dtype(self) -> np.dtype:
        """Record layout: the bytes from and before the anchor, zeroed outside the chunk, and the first window's ``lead``."""
        text_fields = [
            ("suffix", "u1", (self.depth,)),
            ("before", "u1", (self.longest_lead,)),
        ]
        return np.dtype(
            [
                *text_fields,
                ("lead", "i4"),
                ("count", "i4"),
                ("doc", "i8"),
                ("tie", "i8"),
                ("start", "i4"),
            ]
        )

    def locate(
        self, data: np.ndarray, segments: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Split segments of windows wherever the anchor changes. ``data`` holds their concatenated bytes.

        Returns the resulting ranges, their start and anchor positions in ``data``, and their anchor hashes.
        """
        hashes = SpanHasher(data).windows(self.anchor_bytes)
        minimizers = hashes >> 24 << 24 | np.arange(len(hashes), dtype=np.uint64)
        width = 1
        while width <= self.longest_lead:
            step = min(width, self.longest_lead + 1 - width)
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            width = width + step
        offsets = lengths_to_offsets(segments["count"] + self.depth - 1)[:-1]
        is_boundary = np.append(mark_group_starts(minimizers), True)
        is_boundary[offsets] = is_boundary[offsets + segments["count"]] = True
        boundaries = np.flatnonzero(is_boundary)
        segment_ids = np.repeat(
            np.arange(len(offsets)),
            np.diff(np.searchsorted(boundaries, offsets), append=len(boundaries) - 1),
        )
        in_segment = boundaries[:-1] < (offsets + segments["count"])[segment_ids]
        starts = boundaries[:-1][in_segment]
        segment_ids = segment_ids[in_segment]
        ranges = segments.take(segment_ids)
        ranges["start"] += starts - offsets[segment_ids]
        ranges["count"] = np.diff(boundaries)[in_segment]
        anchors = (minimizers[starts] & (1 << 24) - 1).astype(np.intp)
        return ranges, starts, anchors, hash_columns(hashes[anchors])

    def read(self, data: np.ndarray, segments: np.ndarray) -> np.ndarray:
        """Build the chunk records for the given segments."""
        ranges, starts, anchors, _ = self.locate(data, segments)
        contexts = sliding_window_view(
            np.pad(data, (self.longest_lead, self.depth)),
            self.longest_lead + self.depth,
        )
        return self._records(contexts[anchors], anchors - starts, ranges)

    def split(self, chunks: np.ndarray) -> np.ndarray:
        """Explode chunks into one chunk per window."""
        chunk_ids, leads, ranges = self._windows(chunks)
        return self._records(self._text(chunks)[chunk_ids], leads, ranges)

    def hashes(self, chunks: np.ndarray, n_bytes: int) -> np.ndarray:
        """Hash the first ``n_bytes`` of each chunk record."""
        return hash_columns(
            np.einsum(
                "ij,j->i",
                to_byte_matrix(chunks)[:, :n_bytes],
                hash_columns(np.arange(n_bytes)),
            )
        )

    def sort(self, chunks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sort and deduplicate chunks, returning the first occurrence of each and the ranges of its duplicates."""
        ranks = multikey_quicksort(
            chunks.view(np.uint8),
            np.arange(len(chunks)) * chunks.itemsize,
            self.key_bytes,
        )
        ranges = extract_ranges(chunks)
        order = np.lexsort([ranges["start"], ranges["tie"], ranges["doc"], ranks])
        ranges = ranges.take(order)
        is_first = mark_group_starts(ranks[order])
        # Identical input rows emit the same chunk at the same location, which must not count as its own duplicate.
        is_duplicate = (
            mark_group_starts(ranges["doc"], ranges["tie"], ranges["start"]) & ~is_first
        )
        return chunks.take(order[is_first]), ranges[is_duplicate]

    def later_windows(self, distinct_chunks: np.ndarray) -> np.ndarray:
        """Return the ranges of individual windows that duplicate an earlier one, given sorted, distinct chunks."""
        prefixes = distinct_chunks["suffix"][:, : self.anchor_bytes].copy()
        _, sizes = find_groups(prefixes.view(f"V{self.anchor_bytes}").ravel())
        candidates = distinct_chunks[np.repeat(sizes > 1, sizes)]
        order = np.lexsort([candidates["start"], candidates["tie"], candidates["doc"]])
        candidates = candidates.take(order)
        anchor_ids = np.repeat(np.arange((sizes > 1).sum()), sizes[sizes > 1])[order]
        text, (chunk_ids, leads, ranges) = self._text(candidates), self._windows(
            candidates
        )
        starts = chunk_ids * text.shape[1] + self.longest_lead - leads
        ranks = multikey_quicksort(
            text.ravel(),
            starts,
            self.depth,
            anchor_ids[chunk_ids] * (self.longest_lead + 1) + leads,
        )
        first_index = np.full(len(ranks), len(ranks))
        np.minimum.at(first_index, ranks, np.arange(len(ranks)))
        return ranges[first_index[ranks] < np.arange(len(ranks))]

    def _text(self, chunks: np.ndarray) -> np.ndarray:
        return np.hstack([chunks["before"], chunks["suffix"]])

    def _windows(self, chunks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the chunk index, lead (offset to the anchor) and range of each window."""
        chunk_ids = np.repeat(np.arange(len(chunks)), chunks["count"])
        window_offsets = expand_ranges(np.zeros(len(chunks), np.int64), chunks["count"])
        ranges = extract_ranges(chunks).take(chunk_ids)
        ranges["start"] += window_offsets
        ranges["count"] = 1
        return chunk_ids, chunks["lead"][chunk_ids] - window_offsets, ranges

    def _records(
        self, text: np.ndarray, leads: np.ndarray, ranges: np.ndarray
    ) -> np.ndarray:
        prefix_masks = np.tri(
            text.shape[1] + 1, text.shape[1], -1, np.uint8
        ) * np.uint8(0xFF)
        starts = self.longest_lead - leads
        text &= (
            prefix_masks[starts + ranges["count"] + self.depth - 1]
            ^ prefix_masks[starts]
        )
        fields = {name: ranges[name] for name in RANGE_DTYPE.names}
        before, suffix = np.hsplit(text, [self.longest_lead])
        return make_records(
            self.dtype, suffix=suffix, before=before, lead=leads, **fields
        )
