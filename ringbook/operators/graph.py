"""Connected components and nearest-source search on an undirected edge list with columns ``a`` and ``b``.

Every iteration is checkpointed, which truncates lineage and limits recomputation after executor loss to one iteration.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import batched, count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, least, lit, struct

from ringbook.operators.joins import lookup_join
from ringbook.staging import checkpoint, stage

# Union and checkpoint the BFS levels once this many accumulate, to keep the query plan small.
_LEVELS_PER_PLAN = 64


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``, the smallest node it is connected to.

    The root (smallest) node of each component is omitted. Each task first contracts its local subgraph into
    stars. Large-star and small-star passes (Kiveris et al., "Connected Components in MapReduce and Beyond",
    2014) then shorten paths that span partitions, so a chain converges in far fewer iterations than it has edges.
    """
    node_type = edges.schema["a"].dataType.simpleString()

    def contract_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for chunk in batched(batches, 100):
            local_edges = pd.concat(chunk)
            codes, nodes = pd.factorize(
                pd.concat([local_edges["a"], local_edges["b"]]), sort=True
            )
            a, b = np.split(codes, 2)
            root = np.arange(len(nodes))
            while (root[a] != root[b]).any():
                np.minimum.at(
                    root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
                )
                while (root != root[root]).any():
                    root = root[root]
            leaves = np.flatnonzero(root != np.arange(len(nodes)))
            yield pd.DataFrame({"a": nodes[leaves], "b": nodes[root[leaves]]})

    edges = edges.select("a", "b")
    while True:
        edges = checkpoint(
            edges.hint("rebalance", "b").mapInPandas(
                contract_partition, f"a {node_type}, b {node_type}"
            )
        )
        if _is_star_forest(edges):
            return edges.select(col("a").alias("node"), col("b").alias("component"))
        edges = _small_star(checkpoint(_large_star(edges)))


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    reverse_edge = struct(col("b").alias("a"), col("a").alias("b"))
    return edges.select(inline(array(struct("a", "b"), reverse_edge)))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    degrees = (
        _symmetrize_edges(edges)
        .groupBy("a")
        .agg(F.count("*").alias("degree"), F.min("b").alias("least"))
    )
    return degrees.where((col("least") < col("a")) & (col("degree") > 1)).isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node in its neighbourhood."""
    directed_edges = _symmetrize_edges(edges)
    min_neighbours = directed_edges.groupBy("a").agg(
        least(F.min("b"), col("a")).alias("least")
    )
    relinked = lookup_join(
        directed_edges.where(col("b") > col("a")), min_neighbours, ["a"], "inner"
    )
    return relinked.select(col("b").alias("a"), col("least").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them. Every edge must have ``a > b``."""
    min_neighbours = edges.groupBy("a").agg(F.min("b").alias("least"))
    relinked = lookup_join(edges, min_neighbours, ["a"], "inner").where(
        col("b") != col("least")
    )
    return (
        relinked.select(col("b").alias("a"), "least")
        .union(min_neighbours)
        .toDF("a", "b")
    )


def find_nearest_source(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """Return each reachable ``node`` with its ``distance`` to the nearest seed and that seed's ``source``.

    ``seeds`` has one row of ``node`` and ``source`` per seed; ties go to the smallest source. This is a multi-source
    breadth-first search. The edges are checkpointed once, and each step joins them to the frontier only. A visited
    neighbour of the frontier must be in the last two levels, so earlier levels are never checked.
    """
    directed_edges = checkpoint(_symmetrize_edges(edges).toDF("node", "neighbour"))
    frontier = stage(seeds.select("node", "source"))
    compacted_levels = []
    levels = []
    for distance in count():
        levels.append(
            frontier.rows.select("node", lit(distance).alias("distance"), "source")
        )
        if not frontier.count:
            return reduce(DataFrame.union, compacted_levels + levels)
        if len(levels) > _LEVELS_PER_PLAN:
            compacted_levels = [
                *compacted_levels,
                checkpoint(reduce(DataFrame.union, levels[:-2])),
            ]
            levels = levels[-2:]
        candidates = lookup_join(
            directed_edges, frontier.join_side, ["node"], "inner"
        ).select("neighbour", lit(distance + 1), "source")
        reached = reduce(DataFrame.union, [*levels[-2:], candidates]).groupBy("node")
        reached = reached.agg(
            F.min("distance").alias("distance"), F.min("source").alias("source")
        )
        frontier = stage(reached.where(col("distance") > distance).drop("distance"))
