"""Word shingle sets as sorted arrays of 64-bit hashes, and Jaccard similarity checks within a tile."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from ringbook.llm.arrays import (
    SpanHasher,
    mark_group_starts,
    expand_ranges,
    hash_columns,
    lengths_to_offsets,
    find_true_runs,
)
from ringbook.llm.texts import iter_block_slices


@dataclass(frozen=True)
class SimilarityConfig:
    """The shingle size in ``words`` and the minimum Jaccard similarity in ``percent`` for two texts to be similar."""

    words: int = 5
    percent: int = 80

    def holds(
        self, overlap: np.ndarray | int, total_size: np.ndarray | int
    ) -> np.ndarray | bool:
        """Return whether two sets with this intersection size and sum of sizes meet the Jaccard threshold."""
        return 100 * overlap >= self.percent * (total_size - overlap)


def shingle_sets(texts: pa.Array, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes concatenated into one array, and the size of each set.

    Words are split on ASCII whitespace, and A-Z is lowercased. A text shorter than ``n_words`` is a single shingle.
    """
    text_bytes = [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]
    data = np.frombuffer(b" ".join(text_bytes).lower(), np.uint8)
    word_starts, word_ends = find_true_runs(
        (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
    )
    text_bounds = np.searchsorted(
        word_starts, lengths_to_offsets([len(text) + 1 for text in text_bytes])
    )
    shingle_lengths = np.minimum(np.diff(text_bounds), n_words)
    counts = np.where(
        shingle_lengths > 0, np.diff(text_bounds) - shingle_lengths + 1, 0
    )
    shingle_starts = expand_ranges(text_bounds[:-1], counts)
    word_hashes = hash_columns(SpanHasher(data).spans(word_starts, word_ends))
    shingles = SpanHasher(word_hashes).spans(
        shingle_starts, shingle_starts + np.repeat(shingle_lengths, counts)
    )
    offsets = lengths_to_offsets(counts)
    for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
        shingles[start:end].sort()
    is_first = mark_group_starts(shingles)
    is_first[offsets[:-1][counts > 0]] = True
    return shingles[is_first], np.diff(lengths_to_offsets(is_first)[offsets])


class Tile:
    """Shingle sets of similar size, each with an XOR bitmap in which every shingle toggles one bit.

    Shared shingles cancel out, so the Hamming distance between two bitmaps is a lower bound on the size of the sets'
    symmetric difference (Sandes et al., "Bitmap Filter", 2020).
    """

    def __init__(self, texts: pa.Array, similarity: SimilarityConfig) -> None:
        self._similarity = similarity
        parts = [
            shingle_sets(texts[block], similarity.words)
            for block in iter_block_slices(texts)
        ]
        shingles, self.sizes = map(np.concatenate, zip(*parts))
        self._sets = np.split(shingles, np.cumsum(self.sizes)[:-1])
        width = int(self.sizes.max()) // 16 + 1
        indices = np.repeat(np.arange(len(texts)) * width, self.sizes) + (
            (shingles >> 32) * width >> 32
        ).astype(np.intp)
        bitmaps = np.zeros(len(texts) * width, np.uint64)
        np.bitwise_xor.at(bitmaps, indices, np.uint64(1) << (shingles >> 16 & 63))
        self._bitmaps = bitmaps.reshape(-1, width)

    def overlap_bounds(self, probe: int, candidates: np.ndarray) -> np.ndarray:
        """Return an upper bound on the intersection size of the probe set with each candidate set."""
        hamming_distances = np.bitwise_count(
            self._bitmaps[candidates] ^ self._bitmaps[probe]
        ).sum(axis=1, dtype=np.int64)
        return (self.sizes[probe] + self.sizes[candidates] - hamming_distances) // 2

    def overlap(self, left: int, right: int) -> int:
        """Return the exact intersection size of two sets."""
        left_set = self._sets[left]
        right_set = self._sets[right]
        return np.count_nonzero(
            right_set.take(right_set.searchsorted(left_set), mode="clip") == left_set
        )

    def links(
        self, probe: int, candidates: np.ndarray, labels: np.ndarray
    ) -> Iterator[int]:
        """Yield the candidates similar to the probe set, skipping any that share its label at the time they are checked."""
        total_sizes = self.sizes[probe] + self.sizes
        for index in candidates[
            self._similarity.holds(
                self.overlap_bounds(probe, candidates), total_sizes[candidates]
            )
        ].tolist():
            if labels[index] != labels[probe] and self._similarity.holds(
                self.overlap(probe, index), total_sizes[index]
            ):
                yield index
