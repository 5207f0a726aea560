"""Detect benchmark items in a corpus, including copies whose numbers, names and units have been changed.

Both sides are converted to templates (see ``templates``) and joined on the hashes of their token windows (n-grams).
Shared windows align a document's tokens with an item's. An alignment counts as a copy only if its slots are
substituted consistently: each value in the item maps to one value in the copy, and distinct names stay distinct.

The result depends only on a document's match signature (the ``trace`` column): its shared windows and which of its
values in them are equal. Each distinct signature is verified once, so an instruction or template common to many
documents and many items does not cause a join explosion.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    collect_set,
    count_distinct,
    explode,
    expr,
    inline,
    lit,
    map_from_arrays,
    md5,
    min_by,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    unhex,
    when,
    zeroifnull,
)

from ringbook.llm.arrays import expand_ranges, hash_columns, lengths_to_offsets
from ringbook.llm.corpus import text_digest, checkpoint_to_parquet
from ringbook.llm.tasks import Batches, map_batches
from ringbook.llm.templates import VIEWS, SlotType, Template, extract_templates
from ringbook.llm.texts import iter_block_slices, to_python_strings
from ringbook.operators.joins import lookup_join
from ringbook.staging import stage

# The pre-join Bloom filter is sized per benchmark window and capped at 16 MB. Past the cap, false positives increase.
_FILTER_BITS_PER_WINDOW = 64
_MOST_FILTER_BITS = 27
_FILTER_PROBES = 4

_ITEM_WINDOWS_SCHEMA = (
    "key long, values array<long>, slots array<tinyint>, place long, view long, item binary, item_id long, "
    "item_tokens long"
)
_SIGNATURES_SCHEMA = "digest binary, windows array<struct<view long, at long, key long, found array<long>>>, fillers array<long>"
_SLOT_VALUES_TYPE = pa.list_(pa.struct({"value": pa.int64(), "number": pa.int64()}))


@dataclass(frozen=True)
class ContaminationRule:
    """Thresholds for deciding whether a document contains a benchmark item.

    Shared windows of ``window`` tokens must cover at least ``least_share`` of the item or ``least_tokens`` tokens, and
    at least ``least_consistency`` of their slots must fit a single substitution. Items shorter than a window must
    match in full, and items with fewer than ``shortest_item`` tokens are too short to detect reliably.

    Placeholders alone would match unrelated text, so a window counts only if at least half of it is literal. An item
    with no such window uses longer windows, each with at least half a ``window`` of literal words. If the whole item
    has fewer literal words than that, only the template views with fewer placeholders can match it.
    """

    window: int = 8
    least_share: float = 0.5
    least_tokens: int = 13
    least_consistency: float = 0.8
    shortest_item: int = 5


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Flag each row of ``docs`` whose full ``text`` contains a copy of a ``text`` from ``benchmark``.

    The result has ``doc_id``, ``contaminated``, ``n_items`` (distinct benchmark texts matched) and, for the item with
    the most matched tokens, ``item_id``, ``n_tokens``, their ``share`` of the item and ``n_changed`` (slots whose
    values differ). Ties and duplicate benchmark texts resolve to the smallest id.

    Each input row produces one output row, including duplicates, and ids on either side may be null. Null and empty
    texts never match, and an empty benchmark flags nothing. Other columns are ignored.
    """
    joined = lookup_join(
        docs.select("doc_id", text_digest().alias("digest")),
        _find_contaminated_digests(docs, benchmark, rule),
        ["digest"],
    )
    n_items = zeroifnull("n_items")
    return joined.select(
        "doc_id",
        (n_items > 0).alias("contaminated"),
        n_items.alias("n_items"),
        "best.*",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Drop the rows that ``find_contamination`` would flag and return the rest unchanged."""
    keyed_docs = docs.select(struct("*").alias("row"), text_digest().alias("digest"))
    return lookup_join(
        keyed_docs,
        _find_contaminated_digests(docs, benchmark, rule),
        ["digest"],
        "left_anti",
    ).select("row.*")


def _find_contaminated_digests(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule
) -> DataFrame:
    """Return the ``digest``, ``n_items`` and ``best`` match of each contaminated text, staged for a join."""
    items = benchmark.groupBy("text").agg(
        F.min("item_id").cast("long").alias("item_id")
    )
    windows = map_batches(
        items.withColumn("item", text_digest()),
        partial(_extract_item_windows, rule),
        _ITEM_WINDOWS_SCHEMA,
    )
    windows = checkpoint_to_parquet(windows, "benchmark-windows")
    signatures = checkpoint_to_parquet(_build_match_signatures(docs, windows), "traces")

    matches = (
        signatures.dropDuplicates(["trace"])
        .select("trace", inline("windows"))
        .join(windows, ["view", "key"])
    )
    match = struct(
        (col("at") - col("place")).alias("shift"), "place", "slots", "values", "found"
    )
    candidates = matches.groupBy("trace", "item", "item_id", "view", "item_tokens").agg(
        collect_list(match).alias("all")
    )
    schema = "trace binary, item binary, item_id long, view long, n_tokens long, share double"
    verified = map_batches(
        candidates,
        partial(_verify_candidates, rule),
        f"{schema}, filled array<struct<value: long, number: long>>",
    )

    details = struct("item_id", "n_tokens", "share", "filled")
    best = min_by(
        details, struct(-col("n_tokens"), "item_id", "view", -col("share"), "item")
    )
    best_matches = verified.groupBy("trace").agg(
        count_distinct("item").alias("n_items"), best.alias("best")
    )
    changed_slots = F.filter(
        "best.filled", lambda slot: slot.value != col("fillers")[slot.number]
    )
    best = (
        col("best")
        .withField("n_changed", size(changed_slots).cast("long"))
        .dropFields("filled")
        .alias("best")
    )
    return stage(
        lookup_join(signatures, best_matches, ["trace"], "inner").select(
            "digest", "n_items", best
        )
    ).join_side


def _build_match_signatures(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """Return the ``digest``, matched ``windows`` and 128-bit signature (``trace``) of each text with a window match.

    Positions are relative to the first shared window of their view, and ``found`` holds indices into the text's
    ``fillers`` list. The signature is therefore independent of both the surrounding text and the concrete values.
    """
    bloom_filter = docs.sparkSession.sparkContext.broadcast(_Sieve.of(windows))
    texts = docs.select(text_digest().alias("digest"), "text")
    candidates = map_batches(
        texts,
        partial(_prefilter_windows, bloom_filter),
        "key long, found array<long>, at long, digest binary",
    )
    matched = lookup_join(
        candidates,
        stage(windows.select("key", "view").distinct()).join_side,
        ["key"],
        "inner",
    )
    first_positions = (
        F.min(when(col("view") == view.value, col("at"))) for view in VIEWS
    )
    matched = matched.groupBy("digest").agg(
        sort_array(collect_set(struct("view", "at", "key", "found"))).alias("windows"),
        map_from_arrays(
            lit([view.value for view in VIEWS]).cast("array<long>"),
            array(*first_positions),
        ).alias("first"),
    )
    rebased = transform(
        "windows",
        lambda window: window.withField("at", window.at - col("first")[window.view]),
    )
    indexed = map_batches(
        matched.select("digest", rebased.alias("windows")),
        _index_slot_values,
        _SIGNATURES_SCHEMA,
    )
    return indexed.withColumn("trace", unhex(md5(to_json("windows"))))


def _index_slot_values(batches: Batches) -> Batches:
    """Dictionary-encode each text's values in order of first appearance in its windows."""
    for batch in batches:
        view, position, key, found = batch["windows"].flatten().flatten()
        text_offsets, window_offsets = (
            lengths_to_offsets(lists.value_lengths().to_numpy())
            for lists in (batch["windows"], found)
        )
        values = found.flatten().to_numpy()
        bounds = window_offsets[text_offsets]
        rows = np.repeat(np.arange(len(batch)), np.diff(bounds))
        codes = pd.factorize(hash_columns(values.view(np.uint64), rows))[0]
        dictionary = values[np.unique(codes, return_index=True)[1]]
        first_codes = codes[bounds[:-1]]
        found = pa.ListArray.from_arrays(window_offsets, codes - first_codes[rows])
        windows = pa.StructArray.from_arrays(
            [view, position, key, found], ["view", "at", "key", "found"]
        )
        yield pa.record_batch(
            {
                "digest": batch["digest"],
                "windows": pa.ListArray.from_arrays(text_offsets, windows),
                "fillers": pa.ListArray.from_arrays(
                    np.append(first_codes, len(dictionary)), dictionary
                ),
            }
        )


def _lists(values: np.ndarray, starts: np.ndarray, length: int) -> pa.Array:
    windows = values[starts[:, None] + np.arange(length)]
    return pa.ListArray.from_arrays(
        np.arange(len(starts) + 1) * length, windows.ravel()
    )


def _window_lengths(rule: ContaminationRule, template: Template) -> np.ndarray:
    """Return each item's window length. If no default window has enough literal words, extend it until all do."""
    lengths = np.minimum(np.diff(template.offsets), rule.window)
    min_literals = (rule.window + 1) // 2
    for row, (start, end) in enumerate(pairwise(template.offsets)):
        literals = np.flatnonzero(template.slots[start:end] == SlotType.LITERAL)
        span_ends = literals[min_literals - 1 :]
        if (
            len(span_ends)
            and (span_ends - literals[: len(span_ends)]).min() >= rule.window
        ):
            bounds = np.concatenate([[-1], literals, [end - start]])
            lengths[row] = (bounds[min_literals:] - bounds[:-min_literals]).max()
    return lengths


def _extract_item_windows(rule: ContaminationRule, batches: Batches) -> Batches:
    """Yield each item's distinct windows that have enough literal words, with the number of tokens they cover."""
    for items in (
        batch[block] for batch in batches for block in iter_block_slices(batch["text"])
    ):
        for template in extract_templates(to_python_strings(items["text"])):
            sizes = np.diff(template.offsets)
            slot_cumsum = lengths_to_offsets(template.slots > 0)
            lengths = _window_lengths(rule, template)
            for length in np.unique(
                lengths[lengths >= min(rule.shortest_item, rule.window)]
            ).tolist():
                counts = np.where(lengths == length, sizes - length + 1, 0)
                starts = expand_ranges(template.offsets[:-1], counts)
                rows = np.repeat(np.arange(len(sizes)), counts)
                keys = template.keys(length)[starts]
                selected = np.unique(hash_columns(keys, rows), return_index=True)[1]
                n_literal = length - (
                    slot_cumsum[starts[selected] + length]
                    - slot_cumsum[starts[selected]]
                )
                selected = selected[2 * n_literal >= min(length, rule.window)]
                starts, rows = starts[selected], rows[selected]
                covered = np.unique(starts[:, None] + np.arange(length))
                yield pa.record_batch(
                    {
                        "key": keys[selected].view(np.int64),
                        "values": _lists(
                            template.values.view(np.int64), starts, length
                        ),
                        "slots": _lists(template.slots, starts, length),
                        "place": starts - template.offsets[rows],
                        "view": np.full(len(rows), int(template.view)),
                        "item": items["item"].take(rows),
                        "item_id": items["item_id"].take(rows),
                        "item_tokens": np.diff(
                            np.searchsorted(covered, template.offsets)
                        )[rows],
                    }
                )


@dataclass(frozen=True)
class _Sieve:
    """A Bloom filter over benchmark window keys, so that only the few candidate corpus windows reach the join."""

    lengths: list[int]
    n_bits: int
    words: np.ndarray

    @classmethod
    def of(cls, windows: DataFrame) -> "_Sieve":
        n_windows, lengths = windows.agg(
            F.count("*"), collect_set(size("slots"))
        ).first()
        n_bits = min(
            (_FILTER_BITS_PER_WINDOW * (n_windows + 1)).bit_length(), _MOST_FILTER_BITS
        )
        high = shiftrightunsigned("key", 32)
        low = col("key").bitwiseAND(0xFFFFFFFF)
        bits = windows.select(
            explode(
                array(
                    *(
                        (high + low * probe) % (1 << n_bits)
                        for probe in range(_FILTER_PROBES)
                    )
                )
            )
        )
        nonzero_words = (
            bits.groupBy(shiftright("col", 6))
            .agg(expr("bit_or(shiftleft(1L, int(col % 64)))"))
            .toArrow()
        )
        words = np.zeros(1 << n_bits - 6, "<i8")
        words[nonzero_words[0].to_numpy()] = nonzero_words[1].to_numpy()
        return cls(lengths, n_bits, words)

    def sift(self, keys: np.ndarray) -> np.ndarray:
        """Return the indices of the keys that may be in the benchmark. False positives are possible."""
        hits = np.flatnonzero(self._is_set(keys >> 32))
        for probe in range(1, _FILTER_PROBES):
            hits = hits[
                self._is_set((keys[hits] >> 32) + (keys[hits] & 0xFFFFFFFF) * probe)
            ]
        return hits

    def _is_set(self, hashes: np.ndarray) -> np.ndarray:
        bits = hashes.view(np.int64) & (1 << self.n_bits) - 1
        return (
            self.words.view(np.uint8).take(bits >> 3) >> (bits.astype(np.uint8) & 7) & 1
        ).view(bool)


def _prefilter_windows(sieve: Broadcast, batches: Batches) -> Batches:
    for texts in (
        batch[block] for batch in batches for block in iter_block_slices(batch["text"])
    ):
        for template in extract_templates(to_python_strings(texts["text"])):
            for length in sieve.value.lengths:
                keys = template.keys(length)
                starts = sieve.value.sift(keys)
                rows = np.searchsorted(template.offsets, starts, "right") - 1
                in_bounds = starts + length <= template.offsets[rows + 1]
                starts, rows = starts[in_bounds], rows[in_bounds]
                yield pa.record_batch(
                    {
                        "key": keys[starts].view(np.int64),
                        "found": _lists(template.values.view(np.int64), starts, length),
                        "at": starts - template.offsets[rows],
                        "digest": texts["digest"].take(rows),
                    }
                )


def _verify_candidates(rule: ContaminationRule, batches: Batches) -> Batches:
    """Keep the (signature, item) pairs with a long enough consistent occurrence, and report the longest for each."""
    for batch in batches:
        n_tokens = np.zeros(len(batch), np.int64)
        slot_values = []
        for row, matches in enumerate(batch["all"]):
            occurrences = _find_occurrences(matches.as_py(), rule.window)
            consistent = [
                tokens
                for tokens in occurrences
                if _substitution_consistency(tokens) >= rule.least_consistency
            ]
            longest = max(consistent, key=len, default=[])
            n_tokens[row] = len(longest)
            slot_values.append(
                [
                    (item_value, doc_value)
                    for slot, item_value, doc_value in longest
                    if slot != SlotType.LITERAL
                ]
            )
        coverage = n_tokens / batch["item_tokens"].to_numpy()
        columns = {name: batch[name] for name in ("trace", "item", "item_id", "view")}
        columns |= {
            "n_tokens": n_tokens,
            "share": coverage,
            "filled": pa.array(slot_values, _SLOT_VALUES_TYPE),
        }
        scored = pa.record_batch(columns)
        yield scored.filter(
            (n_tokens >= rule.least_tokens) | (coverage >= rule.least_share)
        )


def _find_occurrences(
    matches: list[dict], window_size: int
) -> Iterator[list[tuple[int, int, int]]]:
    """Yield each occurrence of the item as a list of aligned ``(slot type, item value, document value)`` tokens.

    Windows are grouped into one occurrence as long as their offset from the item changes by no more than a few edits
    would explain.
    """
    aligned, prev_shift = {}, None
    for match in sorted(matches, key=lambda match: (match["shift"], match["place"])):
        if (
            aligned
            and match["shift"] - prev_shift > min(len(match["slots"]), window_size) // 2
        ):
            yield list(aligned.values())
            aligned = {}
        prev_shift = match["shift"]
        aligned |= enumerate(
            zip(match["slots"], match["values"], match["found"]), match["place"]
        )
    yield list(aligned.values())


def _substitution_consistency(tokens: list[tuple[int, int, int]]) -> float:
    """Return the fraction of slots that fit one substitution, built greedily from the most frequent replacements."""
    replacements = Counter(token for token in tokens if token[0] != SlotType.LITERAL)
    mapped_item_values = set()
    used_doc_values = set()
    n_consistent = 0
    for (slot, item_value, doc_value), count in replacements.most_common():
        if item_value not in mapped_item_values and not (
            slot == SlotType.NAME and doc_value in used_doc_values
        ):
            mapped_item_values.add(item_value)
            used_doc_values.add(doc_value)
            n_consistent += count
    return n_consistent / replacements.total() if replacements else 1.0
