"""Utilities for processing blocks of text as flat arrays of bytes or code points."""

import unicodedata
from collections.abc import Iterable, Iterator, Sequence
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ringbook.llm.arrays import SpanHasher, lengths_to_offsets

# Bytes of text processed per block, small enough for the derived arrays to fit in the CPU cache.
BLOCK_BYTES = 1 << 19

SPACE, SYMBOL, DIGIT, MARK, LOWER, UPPER = range(6)

# Character kind by Unicode category. Caseless letters map to LOWER, and unlisted categories default to SYMBOL.
_KIND_BY_UNICODE_CATEGORY = {
    "Nd": DIGIT,
    "Mn": MARK,
    "Mc": MARK,
    "Ll": LOWER,
    "Lm": LOWER,
    "Lo": LOWER,
    "Lu": UPPER,
    "Lt": UPPER,
}

# Unicode has no letters or digits beyond its first four planes.
_TABLE_SIZE = 4 << 16


def to_utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of the texts and their boundary offsets. Nulls are treated as empty."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array with one element per slice of ``values`` between consecutive offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_python_strings(texts: pa.Array) -> list[str]:
    """Decode texts to Python strings. Nulls become empty strings and invalid UTF-8 becomes replacement characters."""
    return [
        text.decode(errors="replace") if text else ""
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]


def iter_block_slices(texts: pa.Array, max_bytes: int = BLOCK_BYTES) -> Iterator[slice]:
    """Yield consecutive slices of at most ``max_bytes`` of text. An oversized text gets its own slice."""
    offsets = lengths_to_offsets(pc.fill_null(pc.binary_length(texts), 0).to_numpy())
    start = 0
    while start < len(texts):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1,
        )
        yield slice(start, end)
        start = end


@cache
def _build_char_tables() -> tuple[np.ndarray, np.ndarray]:
    characters = "".join(map(chr, range(_TABLE_SIZE)))
    kinds = (
        (
            SPACE
            if char.isspace()
            else _KIND_BY_UNICODE_CATEGORY.get(unicodedata.category(char), SYMBOL)
        )
        for char in characters
    )
    return np.fromiter(kinds, np.uint8), np.fromiter(
        (ord(char.lower()[0]) for char in characters), np.uint32
    )


class Characters:
    """Texts concatenated into one array of code points, each text followed by a newline.

    ``kinds`` classifies each code point, ``folded`` holds its lowercase form and ``offsets`` marks each text's start.
    """

    def __init__(self, texts: Sequence[str]) -> None:
        code_points = np.frombuffer(
            "\n".join([*texts, ""]).encode("utf-32-le"), "<u4"
        ).astype(np.intp)
        self.offsets = lengths_to_offsets([len(text) + 1 for text in texts])
        self.kinds, self.folded = (
            table.take(code_points, mode="clip") for table in _build_char_tables()
        )

    @cached_property
    def hasher(self) -> SpanHasher:
        """Case-insensitive span hasher."""
        return SpanHasher(self.folded)

    def text_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each position. ``positions`` must be in ascending order."""
        return np.repeat(
            np.arange(len(self.offsets) - 1),
            np.diff(np.searchsorted(positions, self.offsets)),
        )


def hash_words(words: Iterable[str]) -> np.ndarray:
    """Hash each word with ``Characters.hasher``."""
    characters = Characters(list(words))
    return characters.hasher.spans(characters.offsets[:-1], characters.offsets[1:] - 1)


def lookup_hashes(hashes: np.ndarray, known_hashes: np.ndarray) -> np.ndarray:
    """Return the index of each hash in ``known_hashes``, or -1 if it is not found."""
    return pc.fill_null(
        pc.index_in(pa.array(hashes), pa.array(known_hashes)), -1
    ).to_numpy()
