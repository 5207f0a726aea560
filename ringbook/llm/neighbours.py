"""Near-duplicate vector detection with NN-descent (Dong, Charikar and Li, 2011).

Each distinct vector is a node with a nearest-neighbour list. The lists are initialised with random-hyperplane LSH and
refined by comparing each node's neighbours with one another. A link is a pair whose cosine similarity meets the
threshold. A list whose last entry is still a link is saturated and doubles in size. Nodes that saturate the largest
list size are flagged ``crowded``: their links are counted exactly instead of being stored. A brute-force recall audit
then determines whether to retry with new hyperplanes.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import count, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_remove,
    avg,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    dense_rank,
    desc,
    exists,
    explode,
    explode_outer,
    forall,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    row_number,
    sort_array,
    sqrt,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from ringbook.errors import RingbookError
from ringbook.llm.arrays import (
    expand_ranges,
    hash_columns,
    lengths_to_offsets,
    label_connected_components,
)
from ringbook.llm.corpus import index_array, deterministic_rand, checkpoint_to_parquet
from ringbook.llm.tasks import Batches, map_batches, map_groups
from ringbook.operators.graph import connected_components
from ringbook.operators.joins import lookup_join
from ringbook.staging import stage

_NEIGHBOUR_LIST_SIZES = (8, 16, 32, 64)

# Maximum number of vectors on each side of a block matrix multiplication.
BLOCK_VECTORS = 1024

# Allowed false-negative rate of the first LSH pass for pairs exactly at the threshold.
MISSED_SHARE = 0.002

# Minimum fraction of the distinct vectors sampled for the recall audit.
_AUDIT_FRACTION = 1 / 50

# A candidate with a null cosine is a connectivity edge: it only records that both nodes are in the same component.
_CANDIDATES_SCHEMA = "node long, other long, cosine double"
_LINK_COUNTS_SCHEMA = "node long, n_links long"


def find_near_duplicate_vectors(
    vectors_df: DataFrame,
    threshold: float = 0.95,
    least_recall: float = 0.98,
    audit_size: int = 2000,
) -> DataFrame:
    """Link vectors whose double-precision cosine similarity is at least ``threshold``, with no false positives.

    For each input row (``vec_id``, ``embedding``), return ``vec_id``, ``n_links`` (number of other rows linked
    directly), ``component_id`` (smallest id in the connected component), ``kept`` (whether the row has that id) and
    ``recall``. Recall is the mean fraction of true links found for a random sample of distinct vectors, of size about
    ``audit_size`` or 2%, whichever is larger. It is at least ``least_recall``, or null if no sampled vector links to a
    different vector.

    Vectors that are null, empty or all zero, or contain a null or non-finite element, are never linked; nor are
    vectors of different dimensions. Identical vectors are linked, including in duplicate rows. Rows with a null id are
    linked as usual, but ``component_id`` is null only if the component has no other id. Other columns are ignored.
    """
    if not 0 < threshold < 1 or least_recall > 1:
        raise RingbookError(
            "the threshold must lie between 0 and 1, and recall cannot exceed 1"
        )
    vector = col("embedding")
    is_valid = forall(vector, lambda x: F.abs(x) < math.inf) & exists(
        vector, lambda x: x != 0
    )
    rows_df = vectors_df.select("vec_id", when(is_valid, vector).alias("vector"))
    distinct_df = rows_df.dropna(subset="vector").groupBy("vector")
    distinct_df = distinct_df.agg(
        F.min("vec_id").alias("first_id"), F.count("*").alias("copies")
    )
    nodes_df = checkpoint_to_parquet(
        distinct_df.withColumn("node", monotonically_increasing_id()), "vectors"
    )
    n_nodes = nodes_df.count()
    ground_truth_df = stage(
        _count_links_brute_force(nodes_df, threshold, audit_size, n_nodes)
    ).join_side

    graph = NeighbourGraph(nodes_df, threshold)
    for attempt in count():
        graph.consider(_leaves(nodes_df, n_nodes, threshold, attempt))
        graph.descend()
        link_counts_df = graph.link_counts()
        node_recall = least(col("n_links") / col("true_links"), lit(1.0))
        recall = (
            link_counts_df.join(ground_truth_df, "node")
            .agg(avg(node_recall))
            .first()[0]
        )
        if recall is None or recall >= least_recall:
            break

    component_ids_df = link_counts_df.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    result_df = lookup_join(
        rows_df,
        lookup_join(link_counts_df, component_ids_df, ["component"]),
        ["vector"],
    )
    component_id = coalesce("component_id", "vec_id")
    return result_df.select(
        "vec_id",
        zeroifnull(col("n_links") + col("copies") - 1).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
        F.round(lit(recall).cast("double"), 6).alias("recall"),
    )


class NeighbourGraph:
    """Nearest-neighbour lists for all nodes, checkpointed to shared storage after every step."""

    def __init__(self, nodes_df: DataFrame, threshold: float) -> None:
        self._nodes, self._threshold = nodes_df, threshold
        empty_df = nodes_df.select(
            "node", col("node").alias("other"), lit(0.0).alias("cosine")
        ).limit(0)
        self._lists = self._keep_best(empty_df)
        self._bridges = empty_df

    @property
    def n_listed(self) -> int:
        """Total number of links stored in the neighbour lists."""
        return self._lists.agg(zeroifnull(F.sum("n_listed"))).first()[0]

    def consider(self, groups_df: DataFrame) -> None:
        """Compare the ``members`` of each group pairwise and update their neighbour lists."""
        candidates_df = checkpoint_to_parquet(
            map_batches(
                groups_df.select("members"),
                partial(_generate_candidates, self._threshold),
                _CANDIDATES_SCHEMA,
            ),
            "offers",
        )
        self._bridges = self._bridges.union(
            candidates_df.filter(col("cosine").isNull())
        )
        self._lists = checkpoint_to_parquet(
            self._keep_best(self._arcs().union(candidates_df.dropna())), "neighbours"
        )

    def descend(self) -> None:
        """Run NN-descent, comparing neighbours of neighbours until the neighbourhoods converge.

        Only the endpoints of an added or removed edge have a new neighbourhood, so other nodes are not compared again.
        """
        previous_edges_df = self._arcs().select("node", "other").limit(0)
        while True:
            edges_df = self._lists.filter(~col("crowded")).select(
                "node", explode("list.other").alias("other")
            )
            changed_df = (
                edges_df.union(previous_edges_df)
                .groupBy("node", "other")
                .count()
                .filter(col("count") == 1)
            )
            centres = stage(
                changed_df.select(
                    explode(array("node", "other")).alias("centre")
                ).distinct()
            )
            if not centres.count:
                return
            self.consider(self.neighbourhoods(centres.join_side))
            previous_edges_df = edges_df

    def neighbourhoods(self, centres_df: DataFrame | None = None) -> DataFrame:
        """Group each non-``crowded`` node with its neighbours and its nearest reverse neighbours.

        If ``centres_df`` is given, only build groups for the nodes in its ``centre`` column.
        """
        unsaturated_df = self._lists.filter(~col("crowded"))
        rank = row_number().over(
            Window.partitionBy("other").orderBy(desc("cosine"), "node")
        )
        reverse_df = unsaturated_df.select("node", inline("list")).withColumn(
            "place", rank
        )
        reverse_df = reverse_df.filter(col("place") <= _NEIGHBOUR_LIST_SIZES[0]).select(
            "other", "node"
        )
        forward_df = unsaturated_df.select(
            "node", explode(array_append("list.other", col("node")))
        )
        node_state_df = self._nodes.select("node", "vector").join(
            self._lists.select("node", "bar"), "node"
        )
        members_df = forward_df.union(reverse_df).toDF("centre", "node")
        if centres_df is not None:
            members_df = members_df.join(centres_df, "centre", "left_semi")
        return (
            lookup_join(members_df, node_state_df, ["node"], "inner")
            .groupBy("centre")
            .agg(_collect_members())
        )

    def link_counts(self) -> DataFrame:
        """Return each node with its ``component`` and ``n_links``, the total row count of the other nodes it links to."""
        links_df = self._arcs().filter(col("cosine") >= self._threshold)
        edges_df = self._bridges.select("node", "other").distinct().toDF("a", "b")
        nodes_df = self._nodes.join(connected_components(edges_df), "node", "left")
        nodes_df = nodes_df.join(
            self._lists.select("node", "crowded"), "node", "left"
        ).fillna({"crowded": False})
        nodes_df = checkpoint_to_parquet(
            nodes_df.withColumn("component", coalesce("component", "node")),
            "components",
        )
        dense_df = checkpoint_to_parquet(
            _find_dense_components(nodes_df, self._threshold), "crowds"
        )

        sparse_df = nodes_df.join(
            dense_df.filter("counted"), "node", "left_anti"
        ).select("node", "copies")
        pairs_df = (
            links_df.select("node", "other")
            .union(links_df.select("other", "node"))
            .distinct()
        )
        pairs_df = lookup_join(
            pairs_df, sparse_df.toDF("other", "n_links"), ["other"], "inner"
        )
        sparse_counts_df = (
            pairs_df.groupBy("node")
            .agg(F.sum("n_links"))
            .join(sparse_df, "node", "left_semi")
        )
        counts_df = _count_dense_links(dense_df, self._threshold).union(
            sparse_counts_df
        )
        counts_df = counts_df.groupBy("node").agg(F.sum("n_links").alias("n_links"))
        return checkpoint_to_parquet(
            nodes_df.join(counts_df, "node", "left").fillna({"n_links": 0}),
            "link-counts",
        )

    def _arcs(self) -> DataFrame:
        return self._lists.select("node", inline("list")).select(
            "node", "other", "cosine"
        )

    def _keep_best(self, edges_df: DataFrame) -> DataFrame:
        """Keep each node's top-k edges, using the smallest unsaturated list size, or else the largest size.

        ``bar`` is the cosine similarity that a new edge must exceed to enter the list.
        """
        rank = dense_rank().over(
            Window.partitionBy("node").orderBy(
                col("cosine").cast("float").desc(), "other"
            )
        )
        top_k_df = edges_df.withColumn("place", rank).filter(
            col("place") <= _NEIGHBOUR_LIST_SIZES[-1]
        )
        top_k_df = top_k_df.groupBy("node", "other").agg(
            F.max("cosine").alias("cosine"), F.max("place").alias("place")
        )
        is_link = col("cosine") >= self._threshold
        lists_df = top_k_df.groupBy("node").agg(
            sort_array(collect_list(struct("cosine", "other")), asc=False).alias("all"),
            count_if(is_link).alias("n_listed"),
            bool_or(is_link & (col("place") == _NEIGHBOUR_LIST_SIZES[-1])).alias(
                "crowded"
            ),
        )
        unsaturated_sizes = (
            when(col("n_listed") < size, size) for size in _NEIGHBOUR_LIST_SIZES
        )
        list_size = coalesce(*unsaturated_sizes, lit(_NEIGHBOUR_LIST_SIZES[-1]))
        cutoff = coalesce(try_element_at("all.cosine", list_size), lit(-2.0))
        return lists_df.select(
            "node",
            F.slice("all", 1, list_size).alias("list"),
            cutoff.alias("bar"),
            "n_listed",
            "crowded",
        )


def _collect_members() -> Column:
    return collect_list(struct("node", "bar", "vector")).alias("members")


def _normalise_vectors(vectors: pa.Array) -> np.ndarray:
    """Stack vectors of equal dimension into a matrix and L2-normalise each row, avoiding overflow."""
    matrix = vectors.flatten().to_numpy().astype(float).reshape(len(vectors), -1)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    matrix /= np.sqrt(np.einsum("ij,ij->i", matrix, matrix))[:, None]
    return matrix


def _split_by_dimension(rows: pa.Table | pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Split the rows into blocks whose vectors all have the same dimension."""
    dims = pc.list_value_length(rows["vector"])
    for dim in dims.unique():
        yield from pa.table(
            rows.filter(pc.equal(dims, dim))
        ).combine_chunks().to_batches(BLOCK_VECTORS)


def _leaves(
    nodes_df: DataFrame, n_nodes: int, threshold: float, attempt: int
) -> DataFrame:
    """Group nodes into the leaves (LSH buckets) of several random-hyperplane trees.

    A leaf larger than a block is hash-partitioned into half-block parts, and each pair of parts forms a group. Any two
    nodes in a leaf are therefore compared regardless of its size, which the formula for the number of trees assumes.
    """
    n_planes = math.ceil(math.log2(max(1, 1.5 * n_nodes / BLOCK_VECTORS)))
    miss_probability = 1 - (1 - math.acos(threshold) / math.pi) ** n_planes
    n_trees = (
        math.ceil(math.log(MISSED_SHARE, miss_probability)) * (attempt + 1)
        if n_planes
        else 1
    )

    def assign_leaves(batches: Batches) -> Batches:
        for block in (
            block for batch in batches for block in _split_by_dimension(batch)
        ):
            unit_vectors = _normalise_vectors(block["vector"])
            planes = np.random.default_rng(attempt).standard_normal(
                (unit_vectors.shape[1], n_trees * n_planes)
            )
            signatures = (unit_vectors @ planes > 0).reshape(
                len(unit_vectors), n_trees, n_planes
            ) @ (1 << np.arange(n_planes))
            leaves = (
                hash_columns(
                    signatures, np.arange(n_trees), unit_vectors.shape[1], attempt
                )
                .view(np.int64)
                .ravel()
            )
            yield block.append_column(
                "leaves",
                pa.ListArray.from_arrays(
                    np.arange(len(unit_vectors) + 1) * n_trees, leaves
                ),
            )

    schema = f"node long, vector {nodes_df.schema['vector'].dataType.simpleString()}, leaves array<long>"
    hashed_df = checkpoint_to_parquet(
        map_batches(nodes_df.select("node", "vector"), assign_leaves, schema), "leaves"
    )
    members_df = hashed_df.select(
        "node", "vector", lit(-2.0).alias("bar"), explode("leaves").alias("leaf")
    )
    oversized_df = (
        members_df.groupBy("leaf").count().filter(col("count") > BLOCK_VECTORS)
    )
    part_counts_df = oversized_df.select(
        "leaf", ceil(2 * col("count") / BLOCK_VECTORS).alias("n_parts")
    )
    members_df = lookup_join(members_df, stage(part_counts_df).join_side, ["leaf"])
    members_df = members_df.withColumn(
        "part", pmod(xxhash64("leaf", "vector"), "n_parts")
    )
    # The part and partner columns are null for leaves that are not split.
    other_parts = array_remove(index_array(col("n_parts")), col("part"))
    members_df = members_df.withColumn("partner", explode_outer(other_parts))
    return members_df.groupBy(
        "leaf", least("part", "partner"), greatest("part", "partner")
    ).agg(_collect_members())


def _generate_candidates(threshold: float, batches: Batches) -> Batches:
    """Yield nearest-neighbour candidates within each group, using one batched matmul for groups of the same shape."""
    for batch in batches:
        members = batch["members"].flatten()
        nodes = members.field("node").to_numpy()
        cutoffs = members.field("bar").to_numpy()
        vectors = members.field("vector")
        sizes = pc.list_value_length(batch["members"]).to_numpy()
        starts = lengths_to_offsets(sizes)[:-1]
        dims = pc.list_value_length(vectors).to_numpy()[starts]
        for size, dim in set(zip(sizes.tolist(), dims.tolist())):
            matching_starts = starts[(sizes == size) & (dims == dim)]
            groups_per_chunk = BLOCK_VECTORS**2 // (size * max(size, dim)) + 1
            for chunk_starts in np.split(
                matching_starts,
                range(groups_per_chunk, len(matching_starts), groups_per_chunk),
            ):
                rows = expand_ranges(chunk_starts, np.full(len(chunk_starts), size))
                unit_vectors = _normalise_vectors(vectors.take(rows)).reshape(
                    len(chunk_starts), size, dim
                )
                yield from _select_nearest(
                    nodes[rows],
                    cutoffs[rows],
                    (unit_vectors @ unit_vectors.mT).reshape(-1, size),
                    threshold,
                )


def _select_nearest(
    nodes: np.ndarray, cutoffs: np.ndarray, cosines: np.ndarray, threshold: float
) -> Batches:
    """Yield top-k candidates from ``cosines[member, other group member]``, then connectivity edges spanning all links."""
    group_size = cosines.shape[1]
    other_nodes = np.repeat(nodes.reshape(-1, group_size), group_size, axis=0)
    cosines[other_nodes == nodes[:, None]] = -math.inf
    is_link = cosines >= threshold
    n_links = is_link.sum(axis=1)
    list_sizes = np.take(
        _NEIGHBOUR_LIST_SIZES,
        np.searchsorted(_NEIGHBOUR_LIST_SIZES, n_links, "right"),
        mode="clip",
    )
    order = np.argsort(-cosines, axis=1)[:, : list_sizes.max()]
    top_cosines = np.take_along_axis(cosines, order, axis=1)
    rows, ranks = np.nonzero(
        (top_cosines > cutoffs[:, None])
        & (np.arange(top_cosines.shape[1]) < list_sizes[:, None])
    )
    neighbours = other_nodes[rows, order[rows, ranks]]
    yield pa.record_batch(
        {"node": nodes[rows], "other": neighbours, "cosine": top_cosines[rows, ranks]}
    )
    rows, columns = np.nonzero(is_link)
    unique_nodes, inverse = np.unique(nodes, return_inverse=True)
    roots = unique_nodes[
        label_connected_components(
            len(unique_nodes),
            inverse[rows],
            inverse[rows // group_size * group_size + columns],
        )
    ]
    connectivity_edges = pa.record_batch(
        {
            "node": unique_nodes,
            "other": roots,
            "cosine": pa.nulls(len(roots), pa.float64()),
        }
    )
    yield connectivity_edges.filter(roots != unique_nodes)


def _find_dense_components(nodes_df: DataFrame, threshold: float) -> DataFrame:
    """Return the nodes of every component that contains a ``crowded`` node.

    ``counted`` flags nodes whose links are counted exactly and need no neighbour list: the ``crowded`` nodes and the
    ``core`` nodes, which lie within half the threshold angle of the component's mean direction. Any two core nodes are
    linked by the triangle inequality, so their similarity is never computed.
    """

    def dot(a: Column | str, b: Column | str) -> Column:
        return aggregate(
            zip_with(a, b, lambda x, y: x.cast("double") * y),
            lit(0.0),
            lambda acc, x: acc + x,
        )

    members_df = lookup_join(
        nodes_df,
        nodes_df.filter("crowded").select("component").distinct(),
        ["component"],
        "left_semi",
    )
    members_df = members_df.withColumn("norm", sqrt(dot("vector", "vector")))
    sums = members_df.select("component", "norm", posexplode("vector")).groupBy(
        "component", "pos"
    )
    sums = sums.agg(F.sum(try_divide("col", "norm")).alias("sum")).groupBy("component")
    centroids_df = sums.agg(
        sort_array(collect_list(struct("pos", "sum")))["sum"].alias("mean")
    )
    cosine = try_divide(dot("vector", "mean"), col("norm") * sqrt(dot("mean", "mean")))
    is_core = coalesce(
        cosine.between(math.cos(math.acos(threshold) / 2) + 1e-9, 1 + 1e-9), lit(False)
    )
    members_df = lookup_join(members_df, centroids_df, ["component"]).withColumn(
        "core", is_core
    )
    is_counted = (col("crowded") | col("core")).alias("counted")
    return members_df.select(
        "component", "node", "copies", "vector", "core", is_counted
    )


def _count_dense_links(dense_df: DataFrame, threshold: float) -> DataFrame:
    """Return partial ``n_links`` per ``node`` for all pairs with a ``counted`` endpoint.

    Each tile of the similarity matrix is reduced to counts, so the pairs themselves are never emitted.
    """
    is_core = col("core")
    is_counted = col("counted")
    totals_df = dense_df.groupBy("component").agg(
        F.sum(when(is_core, col("copies"))).alias("core_rows"),
        ceil(count_if(is_counted) / BLOCK_VECTORS).alias("n_down"),
        ceil(count_if(~is_core) / BLOCK_VECTORS).alias("n_across"),
    )
    members_df = lookup_join(dense_df, totals_df, ["component"])

    def assign_tiles(condition: Column, axis: str, other_axis: str) -> DataFrame:
        return members_df.filter(condition & (col("n_across") > 0)).select(
            *dense_df.columns,
            lit(axis).alias("side"),
            pmod(xxhash64("node"), f"n_{axis}").alias(axis),
            explode(index_array(col(f"n_{other_axis}"))).alias(other_axis),
        )

    def count_tile_links(tile: pa.Table) -> Batches:
        down, across = (
            tile.filter(pc.field("side") == axis) for axis in ("down", "across")
        )
        if len(down) and len(across):
            is_link = _cosine_matrix(down, across) >= threshold
            yield pa.record_batch(
                {
                    "node": down["node"].to_numpy(),
                    "n_links": is_link @ across["copies"].to_numpy(),
                }
            )
            # Avoid double counting: a counted node gets its links to non-core nodes when it is on the "down" axis.
            is_link &= down["core"].to_numpy()[:, None] | ~across["counted"].to_numpy()
            yield pa.record_batch(
                {
                    "node": across["node"].to_numpy(),
                    "n_links": down["copies"].to_numpy() @ is_link,
                }
            )

    tiles_df = assign_tiles(is_counted, "down", "across").unionByName(
        assign_tiles(~is_core, "across", "down")
    )
    core_counts_df = members_df.filter(is_core).select(
        "node", col("core_rows") - col("copies")
    )
    return map_groups(
        tiles_df, ["component", "down", "across"], count_tile_links, _LINK_COUNTS_SCHEMA
    ).union(core_counts_df)


def _cosine_matrix(down: pa.Table, across: pa.Table) -> np.ndarray:
    """Return pairwise cosine similarities between two node sets, with 0 for self-pairs and mismatched dimensions."""
    left, right = (
        _normalise_vectors(table["vector"].combine_chunks()) for table in (down, across)
    )
    cosines = (
        left @ right.T
        if left.shape[1] == right.shape[1]
        else np.zeros((len(left), len(right)))
    )
    cosines[down["node"].to_numpy()[:, None] == across["node"].to_numpy()] = 0
    return cosines


def _count_links_brute_force(
    nodes_df: DataFrame, threshold: float, min_sample_size: int, n_nodes: int
) -> DataFrame:
    """Compute ``true_links`` for a sample by tiled comparison against all nodes, omitting nodes with no links."""
    sample_size = min(max(min_sample_size, _AUDIT_FRACTION * n_nodes), n_nodes)
    n_blocks = {
        "down": int(sample_size // BLOCK_VECTORS) + 1,
        "across": n_nodes // BLOCK_VECTORS + 1,
    }

    def assign_tiles(rows: DataFrame, axis: str, other_axis: str) -> DataFrame:
        return rows.select(
            "node",
            "copies",
            "vector",
            lit(axis).alias("side"),
            pmod(xxhash64("node"), lit(n_blocks[axis])).alias(axis),
            explode(index_array(lit(n_blocks[other_axis]))).alias(other_axis),
        )

    def count_tile_links(tile: pa.Table) -> Batches:
        down, across = (
            _split_by_dimension(tile.filter(pc.field("side") == axis))
            for axis in ("down", "across")
        )
        for queries, block in product(map(pa.table, down), map(pa.table, across)):
            # The tolerance stops a pair that can round to either side of the threshold from failing every audit.
            counts = (_cosine_matrix(queries, block) >= threshold + 1e-12) @ block[
                "copies"
            ].to_numpy()
            yield pa.record_batch(
                {"node": queries["node"].to_numpy(), "n_links": counts}
            ).filter(counts > 0)

    sample_df = nodes_df.filter(deterministic_rand("vector") * n_nodes < sample_size)
    tiles_df = assign_tiles(sample_df, "down", "across").unionByName(
        assign_tiles(nodes_df, "across", "down")
    )
    counts_df = map_groups(
        tiles_df, ["down", "across"], count_tile_links, _LINK_COUNTS_SCHEMA
    )
    return counts_df.groupBy("node").agg(F.sum("n_links").alias("true_links"))
