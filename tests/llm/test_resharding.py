"""Tests for min-cost flow against brute-force assignment, and for data movement during resharding."""

from collections import Counter, defaultdict
from itertools import permutations, product
from random import Random

import pytest

from ringbook.errors import RingbookError
from ringbook.llm import queries, resharding
from ringbook.llm.flow import Arc, min_cost_max_flow
from ringbook.llm.resharding import Layout, Transfer, plan_transfers, reshard, row_size
from tests.llm.support import make_documents, sorted_tuples, random_text


def get_shard_sizes(rows):
    """Return the size of each shard in bytes, asserting that its slots are contiguous from zero."""
    slots_by_shard = defaultdict(list)
    sizes = Counter()
    for shard, slot, size in rows:
        slots_by_shard[shard].append(slot)
        sizes[shard] += size
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return sizes


@pytest.mark.parametrize("seed", range(20))
def test_flow_cost_matches_optimal_assignment(seed):
    rng = Random(seed)
    costs = {pair: rng.randrange(6) for pair in product(range(5), "abcde")}
    arcs = [Arc("source", n, 3) for n in range(5)] + [
        Arc(name, "sink", 3) for name in "abcde"
    ]
    paths = min_cost_max_flow(
        arcs + [Arc(*pair, 9, cost) for pair, cost in costs.items()], "source", "sink"
    )
    assert sum(amount for amount, _ in paths) == 15
    min_cost = min(
        sum(map(costs.get, enumerate(names))) for names in permutations("abcde")
    )
    assert sum(amount * costs[tuple(path)] for amount, path in paths) == 3 * min_cost


def test_plan_moves_only_surplus_and_prefers_same_zone():
    plan = plan_transfers(
        {0: 100, 1: 100, 2: 10, 7: 30}, [1, 1, 1, 1], zone_of=lambda shard: shard % 2
    )
    expected_transfers = [(0, 0, 60), (0, 2, 40), (1, 1, 60), (2, 2, 10)]
    assert set(map(Transfer._make, expected_transfers)) < set(plan)
    assert sum(n_bytes for source, target, n_bytes in plan if source != target) == 110
    assert (
        sum(n_bytes for source, target, n_bytes in plan if (source - target) % 2) == 10
    )
    with pytest.raises(RingbookError):
        plan_transfers({0: 1}, [0, 0])


def test_reshard_rewrites_only_files_that_lose_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(resharding, "BLOCK_SLOTS", 16)
    make_documents(
        spark, ((n, random_text(n, n % 7)) for n in range(600))
    ).write.parquet(str(tmp_path / "old table"))
    old_layout = reshard(
        Layout.of_table(spark, str(tmp_path / "old table")),
        [1] * 4,
        str(tmp_path / "four"),
    )
    new_layout = reshard(
        Layout.load(spark, str(tmp_path / "four")),
        [3, 3, 0, 1, 3],
        str(tmp_path / "changed"),
    )
    assert {file for file in old_layout.files if file.shard < 2} < {*new_layout.files}

    before, after = (
        {
            doc_id: placement
            for doc_id, *placement in layout.read()
            .select("doc_id", "shard", "slot", row_size())
            .collect()
        }
        for layout in (old_layout, new_layout)
    )
    total_bytes = get_shard_sizes(before.values()).total()
    max_row_bytes = max(size for _, _, size in before.values())
    target_sizes = {
        0: 0.3 * total_bytes,
        1: 0.3 * total_bytes,
        3: 0.1 * total_bytes,
        4: 0.3 * total_bytes,
    }
    assert len(after) == 600 and get_shard_sizes(after.values()) == pytest.approx(
        target_sizes, abs=2 * max_row_bytes
    )
    moved_bytes = sum(
        placement[2]
        for doc_id, placement in after.items()
        if placement != before[doc_id]
    )
    assert moved_bytes == pytest.approx(0.4 * total_bytes, abs=3 * max_row_bytes)


@pytest.mark.parametrize(
    "rows",
    [[], [(1, None), (2, ""), (None, "é"), (3, "x" * 2_000_000), *[(4, "same")] * 20]],
)
def test_edge_case_rows_are_each_assigned_exactly_one_slot(spark, tmp_path, rows):
    docs = make_documents(spark, rows)
    docs.write.parquet(str(tmp_path / "old"))
    result_df = reshard(
        Layout.of_table(spark, str(tmp_path / "old")), [1] * 5, str(tmp_path / "new")
    ).read()
    assert sorted_tuples(result_df.drop("shard", "slot")) == sorted_tuples(
        docs.drop("shard", "slot")
    )
    assert get_shard_sizes(
        result_df.select("shard", "slot", row_size()).collect()
    ).keys() <= set(range(5))


def test_query_balances_shard_sizes_to_within_one_document(spark, data_root):
    actual = (
        queries.even_shards(spark, str(data_root / "sf0.01"))
        .select("shard", "slot", "size")
        .collect()
    )
    sizes = get_shard_sizes(actual)
    assert len(actual) == 1000
    assert sizes == pytest.approx(
        dict.fromkeys(range(24), sizes.total() / 24),
        abs=max(row.size for row in actual),
    )
