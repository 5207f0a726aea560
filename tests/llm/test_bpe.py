"""Test chunked BPE encoding against the tokenizers library on full texts, and sequence packing by round trip."""

from collections import defaultdict
from itertools import pairwise
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from ringbook.llm import bpe, packing
from ringbook.llm.packing import (
    SequenceFormat,
    best_fit_decreasing,
    pack_sequences,
    write_sequences,
)
from ringbook.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER, packed_sequences
from tests.llm.support import make_documents, sorted_tuples, random_text

# Synthetic text fragments whose tokenization is sensitive to chunk boundaries.
TEXT_FRAGMENTS = [
    "the",
    "ing",
    "a",
    "'s",
    "'ll",
    "!",
    " ",
    " ",
    "\n",
    "\xa0",
    "\x1c",
    "12",
    "İ",
    "ΟΣ",
    "e",
    "\u0301",
    "\u0323",
]
TEXT_FRAGMENTS += ["😀", "中文", "\u1100\u1161", "<|endoftext|>", "<|", "\0"]


def random_edge_case_text(seed, n_fragments):
    rng = Random(seed)
    return "".join(
        fragment * rng.choice([1] * 20 + [2, 3, 150])
        for fragment in rng.choices(TEXT_FRAGMENTS, k=n_fragments)
    )


def encode_unchunked(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module", params=[WORD_TOKENIZER, BYTE_TOKENIZER])
def file(request):
    return bpe.tokenizer_path(request.param)


def test_chunked_encoding_matches_unchunked_for_any_boundary(file):
    codec = bpe.Codec(Path(file).read_text(encoding="utf-8"))
    tokenizer = Tokenizer.from_file(file)
    texts = [random_edge_case_text(seed, 150) for seed in range(60)] + [
        "a" * 1001,
        "ab" * 500,
        "a" + "\u0301" * 700 + "\u0323",
    ]
    for text, chunk_size in zip(
        texts, Random(0).choices([7, 65, 130, 301], k=len(texts))
    ):
        chunks = [
            text[start : start + chunk_size]
            for start in range(0, len(text), chunk_size)
        ]
        ids = (
            np.frombuffer(encoded, bpe.TOKEN_ID_DTYPE)
            for encoded in codec.encode(pa.array(chunks)).to_pylist()
        )
        assert codec.concatenate(
            list(map(bpe.EncodedText, chunks, ids))
        ).ids.tolist() == encode_unchunked(tokenizer, text)


def test_batched_merges_match_per_word_merges(file):
    codec = bpe.Codec(Path(file).read_text(encoding="utf-8"))
    tokenizer = Tokenizer.from_file(file)
    alphabet = (
        "".join(map(chr, [*range(0x21, 0x200), *range(0x3A0, 0x470)]))
        + "aaaeinrstTH'.,\n" * 60
    )
    texts = [random_text(seed, 300, alphabet) for seed in range(20)] + [
        f" {'a' * n}{'b' * n}" for n in range(60)
    ]
    actual = (
        np.frombuffer(ids, bpe.TOKEN_ID_DTYPE).tolist()
        for ids in codec.encode(pa.array(texts)).to_pylist()
    )
    assert list(actual) == [encode_unchunked(tokenizer, text) for text in texts]


def test_encode_and_decode_match_tokenizers_on_edge_cases(spark, file):
    long_text = random_edge_case_text(1, 900) + random_text(0, 8000)
    tokenizer = Tokenizer.from_file(file)
    rows = [
        (1, None),
        (2, ""),
        (3, " " * 3000),
        (None, random_edge_case_text(2, 40)),
        (None, long_text),
        (4, long_text),
        (4, long_text),
        (4, "x" * 2500),
    ]
    expected = []
    for doc_id, text in rows:
        ids = encode_unchunked(tokenizer, text)
        expected.append(
            (
                doc_id,
                np.array(ids, "<u4").tobytes(),
                tokenizer.decode(ids, skip_special_tokens=False),
                len(ids),
            )
        )
    encoded = bpe.encode(
        make_documents(spark, rows), file, leaf_length=1000, round_trip=True
    )
    assert (
        sorted_tuples(encoded)
        == sorted_tuples(bpe.decode(encoded, file))
        == sorted_tuples(expected)
    )
    assert bpe.encode(make_documents(spark, []), file).isEmpty()


@pytest.mark.parametrize("capacity", [1, 7, 64])
def test_best_fit_decreasing_matches_brute_force(capacity):
    lengths = Random(0).choices(range(1, capacity + 1), k=500)
    loads = []
    for length in sorted(lengths, reverse=True):
        best_fit_load = max(
            (load for load in loads if load + length <= capacity), default=0
        )
        if best_fit_load:
            loads.remove(best_fit_load)
        loads.append(best_fit_load + length)
    bins = best_fit_decreasing(lengths, capacity)
    assert sorted(item for items in bins for item in items) == list(range(500))
    assert sorted(sum(lengths[item] for item in items) for items in bins) == sorted(
        loads
    )


def test_written_sequences_contain_every_token_exactly_once(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(packing, "SHARD_BYTES", 30_000)
    seq_format = SequenceFormat.of(bpe.tokenizer_path(BYTE_TOKENIZER), length=64)
    rows = [(n, random_text(n, n)) for n in range(40)] + [
        (None, random_text(50, 8000)),
        (41, None),
        (42, " a" * 63),
        (43, " a" * 64),
    ]
    rows += [(44, "again <|endoftext|>")] * 30
    packed = write_sequences(
        make_documents(spark, rows), seq_format, str(tmp_path / "packed")
    ).toArrow()

    actual = defaultdict(list)
    matrices = (
        seq_format.matrix(packed[name].combine_chunks())
        for name in ("ids", "position_ids")
    )
    for row, ids, positions in zip(packed.to_pylist(), *matrices):
        for doc_id, offset, (start, end) in zip(
            row["doc_ids"], row["doc_offsets"], pairwise(row["cu_seqlens"])
        ):
            assert positions[start:end].tolist() == list(range(end - start))
            actual[doc_id, offset].append(ids[start:end].tolist())
        assert (ids[end:] == seq_format.end_id).all() and not positions[end:].any()
    expected = defaultdict(list)
    tokenizer = Tokenizer.from_file(seq_format.tokenizer_file)
    for doc_id, text in rows:
        ids = [*encode_unchunked(tokenizer, text), seq_format.end_id]
        for offset in range(0, len(ids), 64):
            expected[doc_id, offset].append(ids[offset : offset + 64])
    assert actual == expected
    assert len(packed.group_by(["shard", "sequence"]).aggregate([])) == len(packed)
    assert len(packed["shard"].unique()) > 1
    assert pack_sequences(make_documents(spark, []), seq_format).isEmpty()


def test_sample_corpus_packs_with_minimal_padding(spark, data_root):
    token_counts = [
        row.cu_seqlens[-1]
        for row in packed_sequences(spark, str(data_root / "sf0.001")).collect()
    ]
    assert sum(token_counts) > 0.98 * 2048 * len(token_counts)
