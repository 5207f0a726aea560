"""NumPy idioms for the ragged data that tasks work on: ranges, runs and hashes of spans."""

from functools import lru_cache

import numpy as np
import xxhash

_HASH_BASE = 0x9E3779B97F4A7C15

# Polynomial hashes modulo 2**64 collide on certain regular strings from about a thousand values on.
_MAX_POLYNOMIAL_LENGTH = 256


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Where each of consecutive parts starts, followed by where the last one ends."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All positions of the given ranges, one range after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts and exclusive ends of the runs of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2].copy(), edges[1::2].copy()


def mark_group_starts(*columns: np.ndarray) -> np.ndarray:
    """Marks the first row, and each row that differs from the one before it."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return changed


def find_groups(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first row and the size of each run of equal rows."""
    firsts = np.flatnonzero(mark_group_starts(*columns))
    return firsts, np.diff(firsts, append=len(columns[0]))


def hash_columns(*columns: np.ndarray | int) -> np.ndarray:
    """One 64-bit hash per row of integer columns. The constants are those of SplitMix64."""
    state = np.zeros(1, np.uint64)
    for column in columns:
        state = state + np.asarray(column).astype(np.uint64, copy=False)
        state += np.uint64(_HASH_BASE)
        state ^= state >> 30
        state *= np.uint64(0xBF58476D1CE4E5B9)
        state ^= state >> 27
        state *= np.uint64(0x94D049BB133111EB)
        state ^= state >> 31
    return state


@lru_cache(maxsize=1)
def _hash_base_powers(size: int) -> tuple[np.ndarray, ...]:
    return tuple(
        np.cumprod(np.full(size, base, np.uint64))
        for base in (_HASH_BASE, pow(_HASH_BASE, -1, 1 << 64))
    )


class SpanHasher:
    """64-bit hashes of any spans of an unsigned array, from one pass of prefix sums.

    Equal spans get equal hashes wherever they lie. Pass them through ``mix`` before using only some of their bits.
    """

    def __init__(self, values: np.ndarray) -> None:
        powers, self._inverses = _hash_base_powers(
            1 << max(20, len(values).bit_length())
        )
        self._values = values
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.multiply(values, powers[1 : len(values) + 1], out=self._sums[1:])
        np.cumsum(self._sums, out=self._sums)

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The hash of each span from a start to its exclusive end."""
        lengths = ends - starts
        hashes = (self._sums[ends] - self._sums[starts]) * self._inverses[
            starts
        ] + lengths.astype(np.uint64)
        for span in np.flatnonzero(lengths > _MAX_POLYNOMIAL_LENGTH):
            hashes[span] = xxhash.xxh3_64_intdigest(
                self._values[starts[span] : ends[span]].tobytes()
            )
        return hashes

    def windows(self, length: int) -> np.ndarray:
        """The hash of the ``length`` values from each position that has so many."""
        hashes = self._sums[length:] - self._sums[:-length]
        hashes *= self._inverses[: len(hashes)]
        return hashes


def label_connected_components(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``size`` nodes, the smallest node that the edges from ``a`` to ``b`` connect it to."""
    root = np.arange(size)
    while (apart := root[a] != root[b]).any():
        a, b = root[a[apart]], root[b[apart]]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root != root[root]).any():
            root = root[root]
    return root
