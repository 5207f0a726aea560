"""Tests for the properties the jobs need on a cluster: scan pruning, skew handling and bounded broadcasts."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    repeat,
    spark_partition_id,
    struct,
    when,
)

from ringbook import staging
from ringbook.errors import RingbookError
from ringbook.operators.joins import lookup_join, split_by_bloom_filter, anti_join
from ringbook.plans.catalog import get_named_queries
from ringbook.session import CHECKPOINT_DIR_KEY, get_checkpoint_dir
from ringbook.staging import stage
from tests.support import (
    DAY,
    assert_same_rows,
    at,
    make_call,
    make_change,
    days,
    run_sql_definition,
    end,
    make_df,
    rows_shuffled,
    measure_shuffle_rows,
    write_tables,
)

QUERIES = get_named_queries()


def get_physical_plan(df):
    """Return the physical plan as a string. After an action on ``df``, this is the final executed plan."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@pytest.fixture
def settings(spark):
    """Override Spark SQL settings for the duration of one test."""
    overridden_keys = []

    def set_conf(**overrides):
        for key, value in overrides.items():
            overridden_keys.append(f"spark.sql.{key.replace('_', '.')}")
            spark.conf.set(overridden_keys[-1], value)

    yield set_conf
    for key in overridden_keys:
        spark.conf.unset(key)


@pytest.mark.parametrize(
    "name",
    [
        "morning_plan",
        "week_ahead_plan",
        "reconcile_acks",
        "route_callbacks",
        "returned_calls",
        "trial_arm_balance",
    ],
)
def test_plans_use_only_equi_joins_and_no_python_udfs(spark, odd_dir, name):
    assert not re.search(
        "Python|Pandas|Cartesian|NestedLoop",
        get_physical_plan(QUERIES[name](spark, odd_dir)),
    )


def test_morning_plan_pushes_down_date_filters_and_prunes_columns(
    spark, odd_dir, settings
):
    settings(maxMetadataStringLength="10000")
    plan = get_physical_plan(QUERIES["morning_plan"](spark, odd_dir))
    pushed_filters = " ".join(re.findall("PushedFilters: .*", plan))
    assert "In(nvdate" in pushed_filters and f"EqualTo(date,{DAY})" in pushed_filters
    assert "form:" not in pushed_filters and "note:" not in pushed_filters


def test_ledger_read_prunes_date_partitions(spark, store):
    store.ledger.overwrite(
        make_df(spark, "calls", [make_call("a"), make_call("b", date=days(-1))])
    )
    assert [
        f"date={DAY}" in file for file in store.ledger.read([DAY, days(1)]).inputFiles()
    ] == [True]


@pytest.mark.usefixtures("no_broadcast")
def test_lookup_join_splits_skewed_partition_even_against_aggregated_table(
    spark, settings
):
    settings(
        adaptive_skewJoin_skewedPartitionThresholdInBytes="50k",
        adaptive_advisoryPartitionSizeInBytes="50k",
    )
    skewed_df = spark.range(0, 100_000, numPartitions=8).selectExpr(
        "id", "if(id % 10 < 8, 0, id) AS key"
    )
    totals_df = lookup_join(skewed_df, skewed_df.groupBy("key").count(), ["key"]).agg(
        count("count"), F.max("id")
    )
    assert totals_df.collect() == [(100_000, 99_999)]
    assert "skew=true" in get_physical_plan(totals_df)


@pytest.mark.usefixtures("no_broadcast")
def test_salted_rows_spread_across_partitions_and_only_unsalted_rows_match(
    spark, settings
):
    settings(adaptive_enabled="false")
    skewed_df = spark.range(1000).withColumn("key", lit("hot"))
    lookup_df = spark.createDataFrame([("hot", True)], "key string, found boolean")
    joined_df = lookup_join(
        skewed_df, lookup_df, ["key"], salt=when(col("id") > 0, col("id"))
    )
    rows = joined_df.withColumn("task", spark_partition_id()).collect()
    assert (len(rows), len({row.task for row in rows})) == (1000, 8)
    assert [row.id for row in rows if row.found] == [0]


@pytest.mark.usefixtures("no_broadcast")
def test_staged_rows_are_broadcast_only_within_size_threshold(spark, monkeypatch):
    monkeypatch.setattr(staging, "BROADCAST_BYTES", 10_000)

    def is_broadcast(note_length):
        notes_df = spark.range(10).select(
            "id", struct(repeat(lit("x"), note_length).alias("note")).alias("new")
        )
        return "Broadcast" in get_physical_plan(
            spark.range(100).join(stage(notes_df).join_side, "id", "left")
        )

    assert is_broadcast(10)
    assert not is_broadcast(1000)


@pytest.mark.parametrize("block_bits", [1, 19], ids=["crowded filter", "roomy filter"])
def test_anti_join_is_exact_regardless_of_bloom_filter_false_positives(
    spark, monkeypatch, block_bits
):
    monkeypatch.setattr("ringbook.operators.joins._BLOCK_BITS", block_bits)
    left_keys = [None, *range(600)] * 2
    right_keys = [None, *range(0, 600, 3)] * 2
    left_df, right_df = (
        spark.createDataFrame([(key,) for key in keys], "key long")
        for keys in (left_keys, right_keys)
    )
    assert (
        split_by_bloom_filter(left_df, right_df, ["key"])[0].count() > len(right_keys)
    ) == (block_bits == 1)
    assert_same_rows(
        anti_join(left_df, right_df, ["key"]),
        [{"key": key} for key in left_keys if key is None or key % 3],
    )


def test_bloom_filter_keeps_matches_when_join_key_types_differ(spark):
    candidates_df, unmatched_df = split_by_bloom_filter(
        spark.range(5), spark.range(5).selectExpr("int(id) AS id"), ["id"]
    )
    assert (candidates_df.count(), unmatched_df.count()) == (5, 0)


@pytest.mark.usefixtures("no_broadcast")
def test_large_write_back_does_not_shuffle_historical_rows(spark, tmp_path):
    historical_calls = [
        make_call(f"old{i}", str(i), date=days(-40)) for i in range(1000)
    ]
    open_calls = [make_call(str(i), str(i)) for i in range(10)]
    events = [end(i, at("09:00"), "Busy", str(i)) for i in range(2, 12)]
    change_feed = [
        make_change(1, "delete", "2"),
        make_change(2, "update", "old1", note="theirs"),
        make_change(3, "insert", "new"),
    ]
    input_dir = write_tables(
        tmp_path,
        {
            "calls": historical_calls + open_calls,
            "callbacks": events,
            "ledger_changes": change_feed,
        },
    )
    with rows_shuffled(spark) as shuffle_counts:
        master_df = QUERIES["ledger_write_back"](spark, input_dir)
    assert 0 < max(shuffle_counts + measure_shuffle_rows(master_df)) <= len(open_calls)
    assert_same_rows(master_df, run_sql_definition("ledger_write_back", input_dir))


def test_stage_collects_metrics_and_uses_shared_checkpoint_dir(spark):
    calls_df = make_df(
        spark,
        "calls",
        [
            make_call("a"),
            make_call("b"),
            make_call("c", date=days(-1), actual_call=False),
        ],
    )
    staged = stage(calls_df, dialled=count_if("actual_call"))
    assert (staged.count, staged.dates, staged.totals) == (
        3,
        [days(-1), DAY],
        {"dialled": 2},
    )
    assert spark.conf.get(CHECKPOINT_DIR_KEY) in spark.sparkContext.getCheckpointDir()


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RingbookError, match=CHECKPOINT_DIR_KEY):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))
