"""Tests for near-duplicate vector detection against brute-force all-pairs cosine similarity."""

import math

import numpy as np
import pyarrow as pa
import pytest

from ringbook.llm import neighbours
from ringbook.llm.neighbours import find_near_duplicate_vectors
from tests.brute_force import build_adjacency as adjacency
from tests.llm.support import sorted_tuples, min_component_ids, with_conflicting_columns


def table(spark, ids, vectors):
    columns = {
        "vec_id": pa.array(ids, pa.int64()),
        "embedding": pa.array(vectors, pa.list_(pa.float64())),
    }
    return with_conflicting_columns(
        spark.createDataFrame(pa.table(columns)).repartition(3)
    )


def brute_force_clusters(vectors):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    is_link = (unit_vectors @ unit_vectors.T >= 0.95) & ~np.eye(
        len(unit_vectors), dtype=bool
    )
    components = min_component_ids(
        range(len(unit_vectors)), adjacency(np.argwhere(is_link).tolist())
    )
    return sorted_tuples(
        zip(range(len(unit_vectors)), is_link.sum(axis=1).tolist(), components)
    )


def test_link_counts_are_exact_for_dense_clusters_chains_and_pairs(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_VECTORS", 128)
    rng = np.random.default_rng(0)
    base_vectors = rng.normal(size=(300, 24))
    cluster = base_vectors[0] + rng.normal(size=(220, 24)) * rng.uniform(
        0.02, 0.3, (220, 1)
    )
    chain = [
        base_vectors[1] * math.cos(step / 5) + base_vectors[2] * math.sin(step / 5)
        for step in range(1, 12)
    ]
    pairs = base_vectors[10:60] + rng.normal(size=(50, 24)) * 0.25
    vectors = rng.permutation(
        np.vstack(
            [base_vectors, cluster, chain, pairs, cluster[:5], pairs[:5] * 2, pairs[:5]]
        )
    )

    result_df = find_near_duplicate_vectors(
        table(spark, range(len(vectors)), list(vectors)), least_recall=1
    )
    assert sorted_tuples(
        result_df.select("vec_id", "n_links", "component_id")
    ) == brute_force_clusters(vectors)


def test_nn_descent_finds_links_missing_from_initial_groups(spark):
    """Neighbour lists seeded with nearby points on a line must expand until each holds all 19 other nodes."""
    vectors = [[1.0, n / 100] for n in range(20)]
    nodes = table(spark, range(20), vectors).selectExpr(
        "vec_id AS node", "embedding AS vector"
    )
    groups = [
        ([(n, -2.0, vectors[n]) for n in range(start, start + 8)],)
        for start in (0, 6, 12)
    ]
    graph = neighbours.NeighbourGraph(nodes, threshold=0.95)
    graph.consider(
        spark.createDataFrame(
            groups,
            "members array<struct<node: long, bar: double, vector: array<double>>>",
        )
    )
    assert graph.n_listed < 170
    for _ in range(2):
        graph.consider(graph.neighbourhoods())
    assert graph.n_listed == 20 * 19


def test_failed_recall_audit_widens_search(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_VECTORS", 32)
    monkeypatch.setattr(neighbours, "MISSED_SHARE", 0.2)
    monkeypatch.setattr(neighbours.NeighbourGraph, "descend", lambda graph: None)
    rng = np.random.default_rng(1)
    base_vectors = rng.normal(size=(200, 64))
    vectors = np.vstack(
        [base_vectors, base_vectors + rng.normal(size=(200, 64)) * 0.22]
    )
    actual = find_near_duplicate_vectors(
        table(spark, range(400), list(vectors)), least_recall=0.97
    ).collect()
    assert actual[0].recall >= 0.97
    assert sum(row.n_links for row in actual) / sum(
        row[1] for row in brute_force_clusters(vectors)
    ) == pytest.approx(actual[0].recall)


def test_finds_pairs_in_dense_cluster_despite_leaf_splits(spark, monkeypatch):
    """Cosine similarity is about 0.9 in the cluster and 0.97 in a pair. NN-descent and the audit cannot mask a miss."""
    monkeypatch.setattr(neighbours, "BLOCK_VECTORS", 32)
    monkeypatch.setattr(neighbours.NeighbourGraph, "descend", lambda graph: None)
    rng = np.random.default_rng(2)
    base_vectors = rng.normal(size=(300, 256))
    vectors = 3 + np.vstack(
        [base_vectors, 0.7 * base_vectors + 0.7 * rng.normal(size=base_vectors.shape)]
    )
    actual = find_near_duplicate_vectors(
        table(spark, range(600), list(vectors)), least_recall=0
    ).collect()
    expected = brute_force_clusters(vectors)
    assert sum(row.n_links for row in actual) == sum(row[1] for row in expected)
    assert sorted_tuples(row[:3] for row in actual) == expected


def test_nn_descent_continues_while_neighbour_lists_improve_without_new_links(spark):
    """Only the endpoints of the path are near-duplicates, and it takes several iterations before they are compared."""
    vectors = np.random.default_rng(3).normal(size=(9, 64)).tolist()
    vectors[8] = [2 * x for x in vectors[0]]
    nodes = table(spark, range(9), vectors).selectExpr(
        "vec_id AS node", "embedding AS vector"
    )
    groups = [
        ([(n, -2.0, vectors[n]) for n in (start, start + 1)],) for start in range(8)
    ]
    graph = neighbours.NeighbourGraph(nodes, threshold=0.95)
    graph.consider(
        spark.createDataFrame(
            groups,
            "members array<struct<node: long, bar: double, vector: array<double>>>",
        )
    )
    graph.descend()
    assert graph.n_listed == 2


def test_audit_sample_size_scales_with_table_size(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_VECTORS", 64)
    base_vectors = np.random.default_rng(4).normal(size=(2500, 32))
    vectors_df = table(spark, range(5000), [*base_vectors, *(2 * base_vectors)])
    nodes = vectors_df.selectExpr(
        "vec_id AS node", "embedding AS vector", "1L AS copies"
    )
    audit_sample = neighbours._count_links_brute_force(nodes, 0.95, 10, 5000).collect()
    assert 70 < len(audit_sample) < 130
    assert {row.true_links for row in audit_sample} == {1}


def test_recall_is_null_when_audit_finds_no_links(spark):
    result_df = find_near_duplicate_vectors(table(spark, range(3), list(np.eye(3))))
    assert [row.recall for row in result_df.collect()] == [None] * 3
    assert dict(result_df.dtypes)["recall"] == "double"


def test_invalid_vectors_stay_unlinked_and_null_or_duplicate_ids_link_normally(spark):
    isolated = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ] * 2 + [[1.0, 0.0, 0.0], [-1.0, 0.0]]
    linked = {20: [1.0, 0.0], 21: [1e300, -0.0], None: [1e-300, 1e-302]}
    result_df = find_near_duplicate_vectors(
        table(
            spark, [*range(14), *linked, 21], [*isolated, *linked.values(), linked[21]]
        )
    )
    expected = [(n, 0, n, True) for n in range(14)] + [
        (n, 3, 20, n == 20) for n in (20, 21, 21, None)
    ]
    assert sorted_tuples(result_df.drop("recall")) == sorted_tuples(expected)


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_vectors(table(spark, [], [])).isEmpty()
