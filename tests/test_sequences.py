"""Tests for the two-phase sequence operators, checked against a full sort of each key's rows."""

import statistics
from collections import defaultdict
from datetime import timedelta
from decimal import Decimal
from random import Random

import pytest
from pyspark.sql.functions import col, floor, struct

from ringbook.operators import sequences
from tests.support import at, collect_by_key

SCHEMA = "id int, key string, time int"


@pytest.fixture
def rows():
    """Generate skewed rows: about half share one hot key, and many have tied times."""
    rng = Random(0)
    return [
        (
            row_id,
            rng.choice(["hot", rng.choice([*"abcdefghij", None])]),
            rng.randrange(200),
        )
        for row_id in range(600)
    ]


@pytest.mark.parametrize("salts", [3, sequences.SALTS])
def test_flag_first(spark, monkeypatch, rows, salts):
    monkeypatch.setattr(sequences, "SALTS", salts)
    flagged_df = sequences.flag_first(
        spark.createDataFrame(rows, SCHEMA), ["key"], ["time", "id"], "first"
    )
    expected = {
        row_id: (time, row_id) == min((t, i) for i, k, t in rows if k == key)
        for row_id, key, time in rows
    }
    assert collect_by_key(flagged_df, "id", "first") == expected


@pytest.mark.parametrize("width", [1, 7, 1000])
def test_with_next_value(spark, rows, width):
    df = spark.createDataFrame(rows, SCHEMA)
    bucket = floor(col("time") / width)
    result_df = sequences.with_next_value(
        df, ["key"], struct("time", "id"), bucket, "next"
    )
    expected = {
        row_id: min(
            ((t, i) for i, k, t in rows if k == key and (t, i) > (time, row_id)),
            default=None,
        )
        for row_id, key, time in rows
    }
    assert collect_by_key(result_df, "id", "next") == expected


@pytest.mark.parametrize("width", [1, 7, 1000])
def test_asof_join_previous(spark, rows, width):
    left_rows = [*rows[::2], (-1, "hot", None)]
    right_rows = [*rows[1::2], (-2, "hot", None)]
    dfs = (spark.createDataFrame(side, SCHEMA) for side in (left_rows, right_rows))
    joined_df = sequences.asof_join_previous(
        *dfs, ["key"], "time", floor(col("time") / width), "previous"
    )

    def find_previous(key, time):
        if key is None or time is None:
            return None
        return max(
            ((t, i) for i, k, t in right_rows[:-1] if k == key and t < time),
            default=None,
        )

    assert collect_by_key(joined_df, "id", "previous") == {
        row_id: find_previous(key, time) for row_id, key, time in left_rows
    }


def test_merge_spans_max_gap_is_inclusive(spark):
    intervals = [("09:00", "09:05"), ("09:15", "09:20"), ("09:30:01", "09:31")]
    spans_df = spark.createDataFrame(
        [("a", at(start), at(end), 2) for start, end in intervals],
        "key string, first_ts timestamp_ntz, last_ts timestamp_ntz, n long",
    )
    merged_df = sequences.merge_spans(spans_df, ["key"], timedelta(minutes=10))
    assert sorted(merged_df.collect()) == [
        ("a", at("09:00"), at("09:20"), 4),
        ("a", at("09:30:01"), at("09:31"), 2),
    ]


def test_exact_median(spark):
    rng, values_by_key = Random(0), defaultdict(list)
    for _ in range(2000):
        values_by_key[rng.choice([None, rng.randrange(200)])].append(
            Decimal(rng.randrange(-12, 12)) / 4
        )
    rows = [
        (key, value) for key, group in values_by_key.items() for value in [*group, None]
    ]
    medians_df = sequences.exact_median(
        spark.createDataFrame(rows, "key int, x decimal(18,3)"), ["key"], "x", "median"
    )
    assert collect_by_key(medians_df, "key", "median") == {
        key: float(statistics.median(group)) for key, group in values_by_key.items()
    }
