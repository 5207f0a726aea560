"""Byte-pair encoding (BPE) and decoding of arbitrarily long texts, using tree concatenation.

A long text is split into fixed-length chunks (leaves), ignoring word boundaries, and Spark encodes them in parallel.
Adjacent halves are then merged level by level: a window around the boundary is re-encoded, doubling in size until its
tokens match those of both halves. The result is identical to encoding the whole text at once.

The token ids of a text are packed into one binary value, by default as little-endian unsigned 32-bit integers.
"""

import os
import unicodedata
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from itertools import islice, pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    length,
    lit,
    octet_length,
    posexplode,
    regexp_extract_all,
    zeroifnull,
)
from tokenizers import Tokenizer

from ringbook.errors import RingbookError
from ringbook.llm.corpus import text_digest
from ringbook.llm.merges import WordMerger
from ringbook.llm.tasks import Batches, annotate, map_batches, map_groups
from ringbook.llm.texts import to_binary_array, to_python_strings, to_utf8_buffer
from ringbook.operators.joins import lookup_join

TOKEN_ID_DTYPE = np.dtype("<u4")

# Initial window size in characters on each side of a boundary, and the matching tokens required per side to splice.
_FIRST_WINDOW, _AGREEING_TOKENS = 64, 4

_WORD_CACHE_SIZE = 250_000
_BLOCK_BYTES = 2 << 20

# Possible leading bytes of a UTF-8 whitespace character.
_WHITESPACE_LEAD_BYTES = (*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3)
_PUNCTUATION_BYTES = b'!"#$%&()*+,-./:;=?'

_PROBE_TEXT = "It's 12 o'clock,  isn't it?\n\n Of the\tcafé in the\nend. "


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    if not (folder := folder or os.environ.get("TOKENIZER_DIR")):
        raise RingbookError("name the folder of tokenizer files, or set TOKENIZER_DIR")
    return os.path.join(folder, name)


class EncodedText(NamedTuple):
    """A text segment and its token ids, encoded without surrounding context."""

    text: str
    ids: np.ndarray


class Codec:
    """A tokenizer wrapper for use within a Spark task.

    Most tokenizers never merge across the space before a word or the punctuation after it. For those, each distinct
    word is encoded once and stored in a bounded cache.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokens = pa.array(
            map(self._tokenizer.id_to_token, range(self._tokenizer.get_vocab_size())),
            pa.string(),
        )
        # Never split an added token, and keep the space before it attached to the preceding text.
        added_tokens = [
            token.content.encode()
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._opens_word = ~np.isin(
            np.arange(256),
            [*_WHITESPACE_LEAD_BYTES, *(token[0] for token in added_tokens)],
        )
        self._ends_word = np.isin(
            np.arange(256), list(set(_PUNCTUATION_BYTES).difference(*added_tokens))
        )
        self._merger = WordMerger(self._tokenizer)
        self._known: dict[bytes, bytes] = {}
        self._by_word = (
            self._encode_by_word(pa.array([_PROBE_TEXT]))[0].as_py()
            == self._encode_one(_PROBE_TEXT).tobytes()
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the packed token ids of each text."""
        if self._by_word:
            return self._encode_by_word(texts)
        return pa.array(
            [self._encode_one(text).tobytes() for text in to_python_strings(texts)],
            pa.binary(),
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each id sequence to text, keeping special tokens. Without a decoder, tokens are joined by spaces."""
        data, offsets = to_utf8_buffer(ids)
        flat_ids, offsets = (
            data.view(TOKEN_ID_DTYPE),
            offsets // TOKEN_ID_DTYPE.itemsize,
        )
        if self._tokenizer.decoder is None:
            return pc.binary_join(
                pa.ListArray.from_arrays(offsets, self._tokens.take(flat_ids)), " "
            )
        sequences = [part.tolist() for part in np.split(flat_ids, offsets[1:-1])]
        return pa.array(
            self._tokenizer.decode_batch(sequences, skip_special_tokens=False),
            pa.string(),
        )

    def concatenate(self, parts: list[EncodedText]) -> EncodedText:
        """Merge consecutive encoded segments into the encoding of their concatenated text."""
        if len(parts) == 1:
            return parts[0]
        mid = len(parts) // 2
        left = self.concatenate(parts[:mid])
        right = self.concatenate(parts[mid:])
        window = _FIRST_WINDOW
        while (ids := self._splice(left, right, window)) is None:
            window *= 2
        return EncodedText(left.text + right.text, ids)

    def _splice(
        self, left: EncodedText, right: EncodedText, window: int
    ) -> np.ndarray | None:
        """Merge two halves by re-encoding ``window`` characters of each together. Return None if that is too few.

        Each side of the window is also encoded separately. That encoding shares one endpoint with its half and the
        other with the window, so it aligns the two: tokens that match both are the same tokens at the same position.
        BPE merges never cross a token on which both neighbouring encodings agree.
        """
        tail_text = left.text[-window:]
        head_text = right.text[:window]
        tail, head, combined = map(
            self._encode_one, (tail_text, head_text, tail_text + head_text)
        )
        prefix_len = _common_prefix_length(tail, combined)
        suffix_len = _common_prefix_length(head[::-1], combined[prefix_len:][::-1])
        sides = (
            (
                tail_text,
                left.text,
                prefix_len
                + _common_prefix_length(tail[::-1], left.ids[::-1])
                - len(tail),
            ),
            (
                head_text,
                right.text,
                suffix_len + _common_prefix_length(head, right.ids) - len(head),
            ),
        )
        for side, half, n_matching in sides:
            # Unicode normalisation may reorder a whole run of combining marks, so the window must extend past it.
            if len(side) < len(half) and (
                n_matching < _AGREEING_TOKENS or all(map(unicodedata.combining, side))
            ):
                return None
        left_ids = left.ids[: len(left.ids) - len(tail) + prefix_len]
        right_ids = right.ids[len(head) - suffix_len :]
        return np.concatenate(
            [left_ids, combined[prefix_len : len(combined) - suffix_len], right_ids]
        )

    def _encode_one(self, text: str) -> np.ndarray:
        return np.array(
            self._tokenizer.encode(text, add_special_tokens=False).ids, TOKEN_ID_DTYPE
        )

    def _encode_by_word(self, texts: pa.Array) -> pa.Array:
        data, offsets = to_utf8_buffer(texts)
        candidates = np.flatnonzero(data[:-1] < ord("A"))
        prev_byte = data[candidates - 1] | 0x20
        byte = data[candidates]
        next_byte = data[candidates + 1]
        starts_word = ((byte == ord(" ")) | (byte == ord("\n"))) & self._opens_word[
            next_byte
        ]
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[candidates] = starts_word | self._ends_word[byte] & (
            prev_byte >= ord("a")
        ) & (prev_byte <= ord("z"))
        is_boundary[candidates[starts_word & (byte == ord("\n"))] + 1] = True
        is_boundary[offsets - 1] = False
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = to_binary_array(data, boundaries).dictionary_encode()
        ids, word_offsets = to_utf8_buffer(
            self._word_ids(words.dictionary).take(words.indices)
        )
        return to_binary_array(ids, word_offsets[np.searchsorted(boundaries, offsets)])

    def _word_ids(self, distinct_words: pa.Array) -> pa.Array:
        if len(self._known) > _WORD_CACHE_SIZE:
            # Evict the newest entries, since the words seen first tend to be the most frequent.
            self._known = dict(islice(self._known.items(), _WORD_CACHE_SIZE * 3 // 4))
        words = distinct_words.to_numpy(zero_copy_only=False).tolist()
        word_ids = list(map(self._known.get, words))
        cache_misses = [index for index, ids in enumerate(word_ids) if ids is None]
        new_words = [words[index].decode(errors="replace") for index in cache_misses]
        merged, offsets = self._merger.encode(new_words)
        merged = merged.astype(TOKEN_ID_DTYPE).tobytes()
        spans = pairwise((offsets * TOKEN_ID_DTYPE.itemsize).tolist())
        for index, word, (start, end) in zip(cache_misses, new_words, spans):
            word_ids[index] = self._known[words[index]] = (
                merged[start:end] or self._encode_one(word).tobytes()
            )
        return pa.array(word_ids, pa.binary())


def _common_prefix_length(a: np.ndarray, b: np.ndarray) -> int:
    size = min(len(a), len(b))
    return int(np.append(a[:size] != b[:size], True).argmax())


def _cast_token_ids(ids: pa.Array, old_type: np.dtype, new_type: np.dtype) -> pa.Array:
    data, offsets = to_utf8_buffer(ids)
    return to_binary_array(
        data.view(old_type).astype(new_type, copy=False), offsets // old_type.itemsize
    )


@dataclass(frozen=True)
class _TokenizerDefinition:
    """The contents of a tokenizer file. A worker caches the codec only for the lifetime of the broadcast variable."""

    text: str

    @cached_property
    def codec(self) -> Codec:
        # Disable tokenizer threading, since Spark allocates one core per task.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        return Codec(self.text)


def _broadcast_codec(spark: SparkSession, tokenizer_file: str) -> Callable[[], Codec]:
    definition = spark.sparkContext.broadcast(
        _TokenizerDefinition(Path(tokenizer_file).read_text(encoding="utf-8"))
    )
    return lambda: definition.value.codec


def encode(
    docs: DataFrame,
    tokenizer_file: str,
    leaf_length: int = 32_768,
    id_type: np.dtype = TOKEN_ID_DTYPE,
    round_trip: bool = False,
) -> DataFrame:
    """Tokenize each ``text`` into ``doc_id``, ``ids`` and ``n_tokens``. No special tokens are added.

    ``tokenizer_file`` is a JSON file from the tokenizers library; truncation and padding are disabled. Texts longer
    than ``leaf_length`` bytes are split into leaves of that many characters. Only those texts are shuffled, once per
    distinct text. ``round_trip`` adds ``decoded``, as ``decode`` would, without a second pass through Python.

    Each input row produces one output row, including duplicates and rows with a null id. A null or empty text has no
    tokens. Other columns are ignored.
    """
    get_codec = _broadcast_codec(docs.sparkSession, tokenizer_file)
    schema, names = (
        ("ids binary, decoded string", ["ids", "decoded"])
        if round_trip
        else ("ids binary", ["ids"])
    )

    def build_output(ids: pa.Array) -> list[pa.Array]:
        output_ids = _cast_token_ids(ids, TOKEN_ID_DTYPE, id_type)
        return [output_ids, get_codec().decode(ids)] if round_trip else [output_ids]

    def encode_leaves(batches: Batches) -> Batches:
        for batch in batches:
            for sub_batch in pa.table(batch).to_batches(
                max(1, _BLOCK_BYTES // leaf_length)
            ):
                yield sub_batch.append_column(
                    "ids", get_codec().encode(sub_batch["text"])
                )

    def merge_leaves(leaves: pa.Table) -> Batches:
        rows = leaves.sort_by("place").to_pylist()
        merged = get_codec().concatenate(
            [
                EncodedText(row["text"], np.frombuffer(row["ids"], TOKEN_ID_DTYPE))
                for row in rows
            ]
        )
        columns = [
            pa.array([rows[0]["digest"]]),
            *build_output(pa.array([merged.ids.tobytes()])),
        ]
        yield pa.record_batch(columns, ["digest", *names])

    docs = docs.select("doc_id", "text")
    is_long = zeroifnull(octet_length("text")) > leaf_length
    short_df = annotate(
        docs.filter(~is_long),
        lambda texts: build_output(get_codec().encode(texts)),
        schema,
        "text",
        _BLOCK_BYTES,
    )
    long_df = docs.filter(is_long).withColumn("digest", text_digest())
    chunks = regexp_extract_all("text", lit(f"(?s).{{1,{leaf_length}}}+"), 0)
    leaves_df = long_df.select(
        "digest", posexplode(chunks).alias("place", "text")
    ).distinct()
    leaves_df = map_batches(
        leaves_df, encode_leaves, "digest binary, place int, text string, ids binary"
    )
    merged_df = map_groups(
        leaves_df, ["digest"], merge_leaves, f"digest binary, {schema}"
    )
    encoded_df = short_df.select("doc_id", *names).union(
        lookup_join(long_df, merged_df, ["digest"]).select("doc_id", *names)
    )
    return encoded_df.withColumn(
        "n_tokens", (length("ids") / id_type.itemsize).cast("long")
    )


def decode(
    encoded_df: DataFrame, tokenizer_file: str, id_type: np.dtype = TOKEN_ID_DTYPE
) -> DataFrame:
    """Add or replace ``decoded`` with the text of ``ids``, keeping special tokens. Null ids yield an empty string."""
    get_codec = _broadcast_codec(encoded_df.sparkSession, tokenizer_file)
    return annotate(
        encoded_df,
        lambda ids: [get_codec().decode(_cast_token_ids(ids, id_type, TOKEN_ID_DTYPE))],
        "decoded string",
        "ids",
    )
