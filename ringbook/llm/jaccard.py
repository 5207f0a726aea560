"""Exact Jaccard self-join on word shingles, using length filtering, prefix filtering and bitmap signatures.

Only sets of similar size can match, so they are compared in tiles of adjacent size bands: first by the popcounts
of their bitmaps, then by exact intersection (see ``shingles.Tile``).

Length filtering alone would still self-join a fixed fraction of the corpus, so a prefix filter is also applied:
with shingles ordered by ascending frequency, two similar sets must share a shingle in their prefixes. Each shingle
maps to a *hub*, the first text that contains it, which serves as the blocking key. A text is assigned only to the
tiles of its prefix's hubs. Most prefixes contain only unique shingles, so most texts are assigned to no tile.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    log,
    min_by,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from ringbook.llm.arrays import (
    mark_group_starts,
    find_groups,
    hash_columns,
    lengths_to_offsets,
)
from ringbook.llm.corpus import (
    index_array,
    deterministic_rand,
    text_digest,
    checkpoint_to_parquet,
)
from ringbook.llm.exchange import BUCKET_BYTES, PACKED_SCHEMA, Exchange, make_records
from ringbook.llm.shingles import SimilarityConfig, Tile, shingle_sets
from ringbook.llm.tasks import Batches, map_batches
from ringbook.llm.texts import iter_block_slices
from ringbook.operators.graph import connected_components
from ringbook.operators.joins import lookup_join
from ringbook.staging import checkpoint, stage

# Inverted index entry. A 32-bit hash is enough within a bucket: a collision only overestimates shingle frequency.
_POSTING_DTYPE = np.dtype([("shingle", "u4"), ("node", "i8")])

# Shingle count per text, frequency and hub. The record with frequency 0 holds the text's total shingle count.
_SHINGLE_COUNT_DTYPE = np.dtype(
    [("node", "i8"), ("frequency", "i8"), ("hub", "i8"), ("count", "i4")]
)

# Shingles that would skew a bucket are ranked from a 1-in-N sample of texts. The join is exact under any ranking.
SAMPLE_EVERY = 256
_LEAST_SIGHTINGS = 16
_MOST_COMMON = 1 << 20

# Target number of shingles per block (one side of a tile), and the fixed overhead added for each text.
BLOCK_SHINGLES, _SHINGLES_PER_TEXT = 400_000, 200

_CELL_KEY = ["hub", "band"]


def find_near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id among transitively similar texts.

    Texts are compared without truncation, and the threshold is inclusive. Each input row produces one output row,
    including duplicates. A text that is null or has no words has no shingles and matches nothing. Rows with a null id
    are matched as usual, but ``component_id`` is null only if the component has no other id. Other columns are ignored.
    """
    joined = lookup_join(
        docs.select("doc_id", text_digest().alias("digest")),
        _assign_components(docs, similarity),
        ["digest"],
    )
    component_id = when(
        col("size") > 0, coalesce("leader.first_id", "first_id")
    ).otherwise(col("doc_id"))
    return joined.select(
        "doc_id",
        zeroifnull("size").alias("n_shingles"),
        component_id.alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one unmodified row with the smallest id from each group of ``find_near_duplicate_groups``.

    Rows whose text is null or has no words are always kept.
    """
    texts = _assign_components(docs, similarity)
    duplicates = texts.filter(
        (col("size") > 0) & ((col("copies") > 1) | col("leader").isNotNull())
    )
    is_leader = coalesce("leader.digest", "digest") == col("digest")
    duplicate_lookup = stage(
        duplicates.select("digest", "first_id", is_leader.alias("leads"))
    ).join_side
    rows = docs.select(struct("*").alias("row"), text_digest().alias("digest"))
    is_first = col("leads") & col("row.doc_id").eqNullSafe(col("first_id"))
    leaders = (
        lookup_join(rows, duplicate_lookup, ["digest"], "inner")
        .filter(is_first)
        .dropDuplicates(["digest"])
    )
    return (
        lookup_join(rows, duplicate_lookup, ["digest"], "left_anti")
        .select("row.*")
        .union(leaders.select("row.*"))
    )


def find_similar_pairs(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return all similar pairs of distinct texts as ``doc_id`` and ``other_id``, using each text's smallest id.

    A group of n similar texts has up to n(n-1)/2 pairs; ``find_near_duplicate_groups`` avoids materialising them.
    """
    texts = _deduplicate_texts(docs)
    edges = _find_similarity_edges(
        texts, _sets(texts, similarity), similarity, spanning=False
    ).distinct()
    for side in ("a", "b"):
        edges = lookup_join(
            edges,
            texts.select(col("node").alias(side), col("first_id").alias(f"{side}_id")),
            [side],
        )
    return edges.select(
        least("a_id", "b_id").alias("doc_id"),
        greatest("a_id", "b_id").alias("other_id"),
    )


def _assign_components(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each distinct text's ``size`` and component representative (``leader``), null if it has no edges."""
    texts = _deduplicate_texts(docs)
    sets = _sets(texts, similarity)
    non_roots = connected_components(
        _find_similarity_edges(texts, sets, similarity, spanning=True)
    )
    roots = non_roots.select(col("component").alias("node"), "component").distinct()
    members = texts.select("node", "first_id", "digest").join(
        non_roots.union(roots), "node"
    )
    sort_key = struct(col("first_id").isNull().alias("is_null"), "first_id", "digest")
    leaders = lookup_join(
        members,
        members.groupBy("component").agg(F.min(sort_key).alias("leader")),
        ["component"],
    )
    return (
        texts.drop("text")
        .join(sets.drop("hubs"), "node")
        .join(leaders.select("node", "leader"), "node", "left")
    )


def _deduplicate_texts(docs: DataFrame) -> DataFrame:
    """Return one row per distinct text with a ``node`` id, its row count (``copies``) and smallest id (``first_id``)."""
    rows = docs.select(text_digest().alias("digest"), "text", "doc_id").filter(
        col("text").isNotNull()
    )
    counts = rows.groupBy("digest").agg(
        F.min("doc_id").alias("first_id"), count("*").alias("copies")
    )
    duplicate_counts = stage(counts.filter(col("copies") > 1)).join_side
    deduplicated = (
        lookup_join(rows, duplicate_counts, ["digest"], "inner")
        .select("digest", "text", "first_id", "copies")
        .distinct()
    )
    singletons = lookup_join(rows, duplicate_counts, ["digest"], "left_anti").select(
        "digest", "text", "doc_id", lit(1)
    )
    extra_columns = {
        "node": monotonically_increasing_id(),
        "n_bytes": octet_length("text"),
    }
    return checkpoint_to_parquet(
        deduplicated.union(singletons).withColumns(extra_columns), "distinct-texts"
    )


def _sets(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each ``node`` with its set ``size`` and prefix ``hubs``. A hub's ``rank`` counts the preceding shingles."""
    n_bytes = texts.agg(F.sum("n_bytes")).first()[0] or 0
    exchange = Exchange.for_bytes(texts.sparkSession, 2 * n_bytes)
    common = texts.sparkSession.sparkContext.broadcast(
        _estimate_common_shingles(texts, similarity, n_bytes)
    )
    postings = map_batches(
        texts.select("node", "text"),
        partial(_emit_postings, similarity, common, exchange),
        PACKED_SCHEMA,
    )
    tallies = exchange.repack(
        postings, _POSTING_DTYPE, partial(_count_shingles, exchange)
    )
    schema = "node long, size long, hubs array<struct<hub: long, rank: long>>"
    return checkpoint_to_parquet(
        exchange.unpack(
            tallies,
            _SHINGLE_COUNT_DTYPE,
            partial(_select_prefix_hubs, similarity),
            schema,
        ),
        "shingle-sets",
    )


def _iter_shingle_sets(
    batch: pa.RecordBatch, similarity: SimilarityConfig
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    for block in iter_block_slices(batch["text"]):
        yield batch["node"][block].to_numpy(), *shingle_sets(
            batch["text"][block], similarity.words
        )


def _estimate_common_shingles(
    texts: DataFrame, similarity: SimilarityConfig, n_bytes: int
) -> dict[str, np.ndarray]:
    """Return up to ``_MOST_COMMON`` sorted ``shingle`` hashes, each with an estimated ``frequency`` and a ``hub``."""

    def explode_shingles(batches: Batches) -> Batches:
        for nodes, shingles, sizes in (
            chunk
            for batch in batches
            for chunk in _iter_shingle_sets(batch, similarity)
        ):
            yield pa.record_batch(
                {"shingle": shingles.view(np.int64), "node": np.repeat(nodes, sizes)}
            )

    sample = texts.filter(deterministic_rand("digest") * SAMPLE_EVERY < 1).select(
        "node", "text"
    )
    counts = map_batches(sample, explode_shingles, "shingle long, node long").groupBy(
        "shingle"
    )
    counts = counts.agg(
        (count("*") * SAMPLE_EVERY).alias("frequency"), F.min("node").alias("hub")
    )
    min_frequency = max(_LEAST_SIGHTINGS * SAMPLE_EVERY, n_bytes // (2 * _MOST_COMMON))
    table = (
        counts.filter(col("frequency") >= min_frequency)
        .limit(_MOST_COMMON)
        .toArrow()
        .sort_by("shingle")
    )
    return {name: table[name].to_numpy() for name in table.column_names}


def _emit_postings(
    similarity: SimilarityConfig,
    common: Broadcast,
    exchange: Exchange,
    batches: Batches,
) -> Batches:
    """Emit postings for rare shingles. Set sizes and common shingles are counted map-side instead."""
    common_hashes, frequencies, hubs = (
        common.value[name] for name in ("shingle", "frequency", "hub")
    )
    for chunk in (
        batch[block]
        for batch in batches
        for block in iter_block_slices(batch["text"], BUCKET_BYTES // 2)
    ):
        postings, buckets, tallies = [], [], []
        for nodes, shingles, sizes in _iter_shingle_sets(chunk, similarity):
            shingle_nodes = np.repeat(nodes, sizes)
            indices = common_hashes.searchsorted(shingles.view(np.int64))
            is_common = indices < len(common_hashes)
            is_common[is_common] = common_hashes[indices[is_common]] == shingles[
                is_common
            ].view(np.int64)
            rare_hashes = shingles[~is_common]
            indices = indices[is_common]
            postings.append(
                make_records(
                    _POSTING_DTYPE,
                    shingle=rare_hashes.astype(np.uint32),
                    node=shingle_nodes[~is_common],
                )
            )
            buckets.append(
                ((rare_hashes >> 32) * exchange.n_buckets >> 32).astype(np.uint32)
            )
            tallies.append(make_records(_SHINGLE_COUNT_DTYPE, node=nodes, count=sizes))
            tallies.append(
                make_records(
                    _SHINGLE_COUNT_DTYPE,
                    node=shingle_nodes[is_common],
                    frequency=frequencies[indices],
                    hub=hubs[indices],
                    count=1,
                )
            )
        yield exchange.pack(np.concatenate(postings), np.concatenate(buckets))
        yield _pack_counts(np.concatenate(tallies), exchange, skip=1)


def _count_shingles(exchange: Exchange, postings: np.ndarray) -> Batches:
    """Emit the frequency and hub of each text's shared shingles. Shingles unique to one text need no record."""
    sort_keys = np.sort(
        postings["shingle"].astype(np.uint64) << 32
        | np.arange(len(postings), dtype=np.uint64)
    )
    is_first = mark_group_starts(sort_keys >> 32)
    sort_keys = sort_keys[~(is_first & np.roll(is_first, -1))]
    nodes, (group_starts, sizes) = postings["node"][
        sort_keys & 0xFFFFFFFF
    ], find_groups(sort_keys >> 32)
    hubs = np.repeat(np.minimum.reduceat(nodes, group_starts), sizes)
    yield _pack_counts(
        make_records(
            _SHINGLE_COUNT_DTYPE,
            node=nodes,
            frequency=np.repeat(sizes, sizes),
            hub=hubs,
            count=1,
        ),
        exchange,
    )


def _merge_counts(tallies: np.ndarray) -> np.ndarray:
    """Sum the counts by node, frequency and hub, and return them sorted by those keys."""
    tallies = tallies.take(
        np.lexsort([tallies["hub"], tallies["frequency"], tallies["node"]])
    )
    group_starts, _ = find_groups(tallies["node"], tallies["frequency"], tallies["hub"])
    merged = tallies.take(group_starts)
    merged["count"] = np.add.reduceat(tallies["count"], group_starts)
    return merged


def _pack_counts(
    tallies: np.ndarray, exchange: Exchange, skip: int = 0
) -> pa.RecordBatch:
    tallies = _merge_counts(tallies)
    return exchange.pack(
        tallies, hash_columns(tallies["node"]) % exchange.n_buckets, skip
    )


def _select_prefix_hubs(similarity: SimilarityConfig, tallies: np.ndarray) -> Batches:
    """Select the hubs in each text's prefix: the positions where enough shingles remain to reach the threshold."""
    tallies = _merge_counts(tallies)
    totals = tallies[tallies["frequency"] == 0]
    shared = tallies[tallies["frequency"] > 0]
    sizes = totals["count"].astype(np.int64)
    text_indices = np.searchsorted(totals["node"], shared["node"])
    offsets = lengths_to_offsets(shared["count"])
    remaining = (
        offsets[np.searchsorted(text_indices, text_indices, "right")] - offsets[:-1]
    )
    prefix = np.flatnonzero(100 * remaining >= similarity.percent * sizes[text_indices])
    prefix = prefix[np.lexsort([shared["hub"][prefix], text_indices[prefix]])]
    prefix = prefix[mark_group_starts(text_indices[prefix], shared["hub"][prefix])]
    hubs = pa.StructArray.from_arrays(
        [shared["hub"][prefix], sizes[text_indices[prefix]] - remaining[prefix]],
        ["hub", "rank"],
    )
    hub_lists = pa.ListArray.from_arrays(
        np.searchsorted(text_indices[prefix], np.arange(len(totals) + 1)), hubs
    )
    yield pa.record_batch(
        {"node": totals["node"].copy(), "size": sizes, "hubs": hub_lists}
    )


def _find_similarity_edges(
    texts: DataFrame, sets: DataFrame, similarity: SimilarityConfig, spanning: bool
) -> DataFrame:
    """Return all edges (``a``, ``b``) or, if ``spanning``, a subset with the same connected components.

    A cell holds the texts that share a hub and fall in two adjacent size bands. Large cells are split into blocks,
    and each block is first compared with itself and with the cell's most representative text, the pivot. Texts
    already connected to the pivot need not be compared with each other, so a large cluster of near duplicates takes
    one pass instead of one per pair of blocks.
    """
    members = _get_cell_members(sets, similarity)
    candidates = stage(
        members.groupBy("node").agg(F.max("n_blocks").alias("n_blocks")),
        most_blocks=F.max("n_blocks"),
    )
    candidate_texts = checkpoint_to_parquet(
        texts.select("node", "text").join(candidates.join_side, "node", "left_semi"),
        "candidate-texts",
    )

    def compute_edges(assignments: DataFrame) -> DataFrame:
        entry = struct("node", "label", "block", "is_lower", "reach", "text")
        tiles = lookup_join(assignments, candidate_texts, ["node"], "inner").groupBy(
            *_CELL_KEY, "tile"
        )
        tiles = tiles.agg(collect_list(entry).alias("entries")).filter(
            F.size("entries") > 1
        )
        return checkpoint(
            map_batches(
                tiles, partial(_compare_tiles, similarity, spanning), "a long, b long"
            )
        )

    hash_block = pmod(xxhash64("node"), "n_blocks")
    target_blocks = when(
        col("node") == col("pivot"), index_array(col("n_blocks"))
    ).otherwise(array(hash_block))
    assignments = members.select(
        "*", col("node").alias("label"), explode(target_blocks).alias("block")
    )
    edges = compute_edges(assignments.withColumn("tile", array("block", "block")))
    if (candidates.totals["most_blocks"] or 0) <= 1:
        return edges

    large_cells = members.filter(col("n_blocks") > 1)
    if spanning:
        components = connected_components(edges)
        large_cells = lookup_join(
            large_cells, components.toDF("node", "label"), ["node"]
        )
        large_cells = lookup_join(
            large_cells, components.toDF("pivot", "pivot_label"), ["pivot"]
        )
        label = coalesce("label", "node")
        large_cells = large_cells.withColumns(
            {"label": label, "settled": label == coalesce("pivot_label", "pivot")}
        )
    else:
        large_cells = large_cells.withColumns(
            {"label": col("node"), "settled": lit(False)}
        )
    return edges.union(compute_edges(_assign_tiles(checkpoint(large_cells))))


def _required_block_count(condition: Column) -> Column:
    return ceil(
        F.sum(when(condition, col("size") + _SHINGLES_PER_TEXT).otherwise(0))
        / BLOCK_SHINGLES
    )


def _get_cell_members(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the candidate texts of each cell. ``reach`` is the maximum set size that a matching text can have."""
    size, percent = col("size"), similarity.percent
    band = floor(log(size) / math.log(100 / percent + 1e-6))
    members = sets.select("node", "size", inline("hubs")).select(
        "*",
        (floor((size - col("rank")) * (100 + percent) / percent) - size).alias("reach"),
        explode(array(band, band - 1)).alias("band"),
    )
    members = members.withColumn("is_lower", col("band") == band)
    cells = members.groupBy(*_CELL_KEY).agg(
        ((count("*") > 1) & bool_or("is_lower")).alias("has_pairs"),
        F.min("size").alias("least_size"),
        min_by("node", col("rank") / size).alias("pivot"),
        _required_block_count(lit(True)).alias("n_blocks"),
    )
    members = lookup_join(members, cells.filter("has_pairs"), _CELL_KEY, "inner")
    return checkpoint(
        members.filter(col("reach") >= col("least_size")).drop(
            "has_pairs", "least_size", "rank"
        )
    )


def _assign_tiles(members: DataFrame) -> DataFrame:
    """Assign texts to tiles so that each text that is not ``settled`` is compared with all others in its cell."""
    settled = col("settled")
    counts = members.groupBy(*_CELL_KEY).agg(
        _required_block_count(~settled).alias("n_open"),
        _required_block_count(settled).alias("n_settled"),
    )
    n_open = col("n_open")
    n_settled = col("n_settled")
    node_hash = xxhash64("node")
    assignments = lookup_join(
        members, counts.filter(n_open > 0), _CELL_KEY, "inner"
    ).select(
        "*",
        when(settled, n_open + pmod(node_hash, n_settled))
        .otherwise(pmod(node_hash, n_open))
        .alias("block"),
        explode(index_array(when(settled, n_open).otherwise(n_open + n_settled))).alias(
            "partner"
        ),
    )
    return assignments.withColumn("tile", sort_array(array("block", "partner")))


def _compare_tiles(
    similarity: SimilarityConfig, spanning: bool, batches: Batches
) -> Batches:
    for batch in batches:
        edges = [
            edge
            for (left_block, right_block), entries in zip(
                batch["tile"].to_pylist(), batch["entries"]
            )
            for edge in _find_tile_edges(
                entries.values, left_block == right_block, similarity, spanning
            )
        ]
        yield pa.record_batch(
            list(np.sort(np.array(edges, np.int64).reshape(-1, 2)).T), ["a", "b"]
        )


def _find_tile_edges(
    entries: pa.StructArray,
    within_block: bool,
    similarity: SimilarityConfig,
    spanning: bool,
) -> Iterator[tuple[int, int]]:
    nodes, labels, blocks, is_lower, max_match_sizes = (
        np.array(column) for column in entries.flatten()[:-1]
    )
    tile = Tile(entries.field("text"), similarity)
    for i in range(len(nodes) - 1):
        rest = slice(i + 1, None)
        is_candidate = (labels[rest] != labels[i]) & (is_lower[rest] | is_lower[i])
        is_candidate &= (tile.sizes[rest] <= max_match_sizes[i]) & (
            max_match_sizes[rest] >= tile.sizes[i]
        )
        candidates = (
            np.flatnonzero(
                is_candidate
                if within_block
                else is_candidate & (blocks[rest] != blocks[i])
            )
            + rest.start
        )
        for j in tile.links(i, candidates, labels) if len(candidates) else ():
            yield nodes[i], nodes[j]
            if spanning:
                labels[labels == labels[j]] = labels[i]
