"""Tests for the digests and counts of the named queries against plain Python reference implementations."""

from hashlib import sha256
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from ringbook.llm import queries
from ringbook.llm.bpe import tokenizer_path
from tests.brute_force import build_adjacency
from tests.llm.support import (
    make_documents,
    sorted_tuples,
    random_text,
    min_component_ids,
)


@pytest.fixture(scope="module")
def texts(spark, data_root):
    """Return the texts of the smallest sample corpus ordered by doc_id, followed by synthetic edge cases."""
    sample_rows = (
        queries.read_table(spark, str(data_root / "sf0.001"), "documents")
        .orderBy("doc_id")
        .collect()
    )
    edge_cases = [
        None,
        "",
        " \n",
        "<|endoftext|> It's 語😀 e\u0301",
        "é" * 333,
        "ab" * 40_000,
        random_text(0, 9000),
        random_text(0, 9000),
    ]
    return [*(row.text for row in sample_rows), *edge_cases]


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory):
    data_dir = str(tmp_path_factory.mktemp("corpus"))
    make_documents(spark, enumerate(texts)).write.parquet(
        queries.table_path(data_dir, "documents")
    )
    return data_dir


def test_token_digests_match_reference_tokenizer(spark, texts, folder):
    tokenizer = Tokenizer.from_file(tokenizer_path(queries.WORD_TOKENIZER))
    expected = []
    for doc_id, text in enumerate(texts):
        token_ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        token_bytes = np.array(token_ids, "<u4").tobytes()
        decoded = tokenizer.decode(token_ids, skip_special_tokens=False).encode()
        expected.append(
            (
                doc_id,
                len(token_ids),
                sha256(token_bytes).hexdigest(),
                sha256(decoded).hexdigest(),
            )
        )
    assert sorted_tuples(queries.token_round_trip(spark, folder)) == sorted_tuples(
        expected
    )


def test_retains_only_bytes_outside_previously_seen_substrings(spark, texts, folder):
    seen, expected = set(), []
    for doc_id, text in enumerate(texts):
        data = (text or "").encode()
        removed_mask = np.zeros(len(data), int)
        for start in range(len(data) - 99):
            if data[start : start + 100] in seen:
                removed_mask[start : start + 100] = 1
            seen.add(data[start : start + 100])
        retained_bytes = np.frombuffer(data, np.uint8)[removed_mask == 0].tobytes()
        n_spans = int((np.diff(removed_mask, prepend=0) == 1).sum())
        expected.append(
            (
                doc_id,
                len(data),
                len(data) - len(retained_bytes),
                n_spans,
                sha256(retained_bytes).hexdigest(),
            )
        )
    assert sorted_tuples(queries.repeated_passages(spark, folder)) == sorted_tuples(
        expected
    )


def test_shards_contain_each_document_once_in_contiguous_slots(spark, texts, folder):
    actual = queries.even_shards(spark, folder).collect()
    encoded_texts = [(text or "").encode() for text in texts]
    assert sorted(row[:3] for row in actual) == [
        (doc_id, len(data) + 8, crc32(data))
        for doc_id, data in enumerate(encoded_texts)
    ]
    for shard in {row.shard for row in actual}:
        slots = sorted(row.slot for row in actual if row.shard == shard)
        assert 0 <= shard < queries.N_SHARDS and slots == list(range(len(slots)))


def test_vector_duplicates_match_brute_force_on_sample_embeddings(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    ids, vectors = zip(
        *queries.read_table(spark, data_dir, "embeddings")
        .select("vec_id", "embedding")
        .collect()
    )
    unit_vectors = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    is_link = (unit_vectors @ unit_vectors.T >= 0.95) & ~np.eye(
        len(unit_vectors), dtype=bool
    )
    components = min_component_ids(ids, build_adjacency(np.argwhere(is_link).tolist()))
    expected = zip(
        ids,
        is_link.sum(axis=1).tolist(),
        components,
        np.equal(ids, components).tolist(),
    )
    assert sorted_tuples(
        queries.vector_duplicates(spark, data_dir).drop("recall")
    ) == sorted_tuples(expected)
