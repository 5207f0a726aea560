"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import re
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from ringbook.llm import exchange, jaccard, queries
from ringbook.llm.jaccard import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_similar_pairs,
)
from ringbook.llm.shingles import SimilarityConfig, Tile
from tests.llm.support import (
    build_pairwise_links,
    make_documents,
    sorted_tuples,
    random_text,
    min_component_ids,
)

STRICT_SIMILARITY = SimilarityConfig(words=4, percent=85)


def brute_force_clusters(rows, similarity):
    def get_shingles(text):
        words = re.findall(rb"[^ \t-\r]+", (text or "").encode().lower())
        return {
            tuple(words[n : n + similarity.words])
            for n in range(max(len(words) - similarity.words, 0) + 1)
        } - {()}

    ids = [doc_id for doc_id, _ in rows]
    shingle_sets = [get_shingles(text) for _, text in rows]
    links = build_pairwise_links(
        shingle_sets,
        lambda a, b: a and 100 * len(a & b) >= similarity.percent * len(a | b),
    )
    return links, sorted_tuples(
        zip(ids, map(len, shingle_sets), min_component_ids(ids, links))
    )


@pytest.fixture(scope="module")
def edited():
    """Generate rows by applying small edits to a few base texts, so many pairs are near the similarity threshold."""
    rng = Random(0)
    texts = [
        random_text(n, size).split() for n, size in enumerate([8, 30, 60, 60, 150])
    ]
    for n in range(400):
        words = list(rng.choice([texts[2], rng.choice(texts)]))
        position = rng.choice([0, len(words), rng.randrange(len(words) + 1)])
        words[position : position + rng.randrange(4)] = random_text(
            rng.choice([n, 0]) + 10, rng.randrange(7)
        ).split()
        texts.append(words)
    return list(zip(rng.sample(range(1000), len(texts)), map(" ".join, texts)))


@pytest.fixture
def crowded(monkeypatch):
    """Lower the size limits so that small groups exercise the code paths for very large groups."""
    monkeypatch.setattr(jaccard, "BLOCK_SHINGLES", 5000)
    monkeypatch.setattr(jaccard, "SAMPLE_EVERY", 4)
    monkeypatch.setattr(exchange, "MOST_DIRECT_BUCKETS", 0)


def test_bit_counts_give_tight_upper_bound_on_overlap(edited):
    tile = Tile(pa.array([text for _, text in edited if text]), STRICT_SIMILARITY)
    other_indices = np.arange(300)
    slack = tile.overlap_bounds(2, other_indices) - [
        tile.overlap(2, other) for other in other_indices
    ]
    assert slack.min() == 0 and np.median(slack) < 2


@pytest.mark.usefixtures("crowded", "no_broadcast")
def test_large_groups_match_brute_force(spark, edited):
    assert (
        sorted_tuples(
            find_near_duplicate_groups(make_documents(spark, edited), STRICT_SIMILARITY)
        )
        == brute_force_clusters(edited, STRICT_SIMILARITY)[1]
    )


@pytest.mark.usefixtures("crowded")
def test_finds_all_similar_pairs_of_distinct_texts(spark, edited):
    rows = [
        (doc_id, text)
        for text, doc_id in {
            text: doc_id for doc_id, text in sorted(edited, reverse=True)
        }.items()
    ]
    links, _ = brute_force_clusters(rows, SimilarityConfig())
    expected = [
        (rows[a][0], rows[b][0])
        for a in links
        for b in links[a]
        if rows[a][0] < rows[b][0]
    ]
    assert sorted_tuples(
        find_similar_pairs(make_documents(spark, edited))
    ) == sorted_tuples(expected)


def test_edge_case_rows_are_grouped_and_deduplicated(spark):
    words = random_text(1, 24).split()
    long_text = random_text(2, 100_000)
    rows = [
        (1, None),
        (2, None),
        (3, " \n"),
        (4, " \n"),
        (5, "One\ttwo"),
        (6, "one  TWO"),
        (7, "É"),
        (8, "é"),
        (9, "a\xa0b"),
    ]
    rows += [
        (10, " ".join(words[:20])),
        (11, " ".join(words[:23])),
        (12, " ".join(words[4:])),
    ]
    rows += [
        (13, long_text),
        (13, long_text),
        (None, f"{long_text} end"),
        (13, "another text under one id"),
        (None, "a b"),
        (None, "a b"),
    ]
    docs = make_documents(spark, rows)
    expected = brute_force_clusters(rows, STRICT_SIMILARITY)[1]
    assert {(11, 20, 10), (12, 17, 12), (6, 1, 5), (4, 0, 4)} < set(expected)
    assert (
        sorted_tuples(find_near_duplicate_groups(docs, STRICT_SIMILARITY)) == expected
    )

    deduplicated_df = drop_near_duplicates(docs, STRICT_SIMILARITY)
    assert deduplicated_df.columns == docs.columns
    assert sorted_tuples(deduplicated_df.select("doc_id", "text")) == sorted_tuples(
        {*rows} - {rows[5], rows[10], rows[14]}
    )


def test_query_matches_brute_force_on_sample_corpus(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    rows = (
        queries.read_table(spark, data_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert (
        sorted_tuples(queries.text_duplicates(spark, data_dir))
        == brute_force_clusters(rows, STRICT_SIMILARITY)[1]
    )
