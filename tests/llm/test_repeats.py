"""Tests for substring deduplication against a brute-force reference that tracks every window seen so far."""

from random import Random

import numpy as np
import pytest

from ringbook.llm import exchange, queries, repeats
from ringbook.llm.repeats import remove_duplicate_substrings
from ringbook.llm.suffixes import multikey_quicksort
from tests.llm.support import make_documents, sorted_tuples, random_text


def brute_force_remove_repeats(rows, min_length):
    seen = set()
    for doc_id, text in sorted(rows):
        data = text.encode()
        removed_mask = np.zeros(len(data), bool)
        for start in range(len(data) - min_length + 1):
            if (window := data[start : start + min_length]) in seen:
                removed_mask[start : start + min_length] = True
            seen.add(window)
        n_spans = int((np.diff(removed_mask.astype(int), prepend=0) == 1).sum())
        yield doc_id, np.frombuffer(data, np.uint8)[~removed_mask].tobytes(), n_spans


def run_remove_repeats(docs, min_length):
    return sorted_tuples(
        remove_duplicate_substrings(docs, min_length).selectExpr(
            "doc_id", "kept", "size(removed)"
        )
    )


@pytest.mark.parametrize("depth", [8, 13, 40])
def test_multikey_quicksort_ranks_suffixes_by_prefix(depth):
    data = bytes(Random(depth).choices([0, 1, 255], [20, 1, 1], k=1500))
    windows = [data[start : start + depth] for start in range(len(data) - depth + 1)]
    ranks = multikey_quicksort(
        np.frombuffer(data, np.uint8), np.arange(len(windows)), depth
    )
    assert ranks.tolist() == list(map(sorted(windows).index, windows))


@pytest.mark.parametrize(
    ("length", "most"),
    [(12, 1000), (100, 1000), (30, 20)],
    ids=["short", "long", "relayed"],
)
def test_matches_brute_force_when_equal_suffixes_span_range_partitions(
    spark, monkeypatch, length, most
):
    monkeypatch.setattr(repeats, "WINDOWS_PER_BUCKET", 1000)
    monkeypatch.setattr(repeats, "MOST_RANGES", most)
    monkeypatch.setattr(exchange, "MOST_DIRECT_BUCKETS", most - 20)
    rng, passage = Random(length), random_text(0, 60)

    def generate_fragment():
        start = rng.randrange(len(passage))
        excerpt = passage[start : start + length + rng.randrange(-2, 30)]
        periodic = rng.choice(["a", "ab", "\0", "é"]) * rng.randrange(2 * length)
        return rng.choice(
            [
                passage,
                excerpt,
                excerpt,
                periodic,
                random_text(rng.getrandbits(32), 4, "ab"),
            ]
        )

    rows = [
        (doc_id, "".join(generate_fragment() for _ in range(rng.randrange(8))))
        for doc_id in rng.sample(range(-500, 500), 200)
    ]
    assert run_remove_repeats(make_documents(spark, rows), length) == sorted_tuples(
        brute_force_remove_repeats(rows, length)
    )


@pytest.mark.usefixtures("no_broadcast")
def test_edge_case_rows_are_deduplicated_in_deterministic_order(spark):
    base_text = "x" * 99 + "y"
    long_text = random_text(1, 120_000)
    shared_prefix = random_text(2, 30, "abcdefgh")
    rows = [
        (1, None),
        (2, ""),
        (3, base_text),
        (3, base_text),
        (None, base_text),
        (4, base_text[1:]),
        (5, f"{long_text}|{long_text}"),
    ]
    actual = run_remove_repeats(
        make_documents(
            spark, [*rows, (6, f"{shared_prefix}1"), (6, f"{shared_prefix}2")]
        ),
        100,
    )
    expected = [
        (1, "", 0),
        (2, "", 0),
        (3, base_text, 0),
        (3, base_text, 0),
        (None, "", 1),
        (4, base_text[1:], 0),
        (5, f"{long_text}|", 1),
    ]
    assert [row for row in actual if row[0] != 6] == sorted_tuples(
        (doc_id, text.encode(), n_spans) for doc_id, text, n_spans in expected
    )
    assert sorted(len(row[1]) for row in actual if row[0] == 6) == [
        1,
        len(shared_prefix) + 1,
    ]
    assert remove_duplicate_substrings(make_documents(spark, [])).isEmpty()


def test_query_counts_removed_bytes_and_spans_in_sample_corpus(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    rows = (
        queries.read_table(spark, data_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    result_df = queries.repeated_passages(spark, data_dir).selectExpr(
        "doc_id", "n_bytes - n_removed", "n_spans"
    )
    assert sorted_tuples(result_df) == sorted_tuples(
        (doc_id, len(retained_bytes), n_spans)
        for doc_id, retained_bytes, n_spans in brute_force_remove_repeats(rows, 100)
    )
