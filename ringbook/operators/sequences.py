"""Order-dependent operators that handle data skew by never sorting all of a key's rows in one task.

Each runs in two stages: first within small buckets of a key's rows, then across one or two rows per bucket.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    floor,
    isnull,
    lag,
    lead,
    lit,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)

SALTS = 1 << 16


def flag_first(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], name: str
) -> DataFrame:
    """Add a boolean column ``name`` that is true on each key's first row. ``order`` must have no ties.

    Rows are ranked per salted key, then the first rows (at most ``SALTS`` per key) are ranked across salts.
    """
    salted = rows.withColumn("_salt", pmod(xxhash64(*order), lit(SALTS)))
    is_first = (
        row_number().over(Window.partitionBy(*keys, "_salt").orderBy(*order)) == 1
    )
    candidates_unsalted = salted.withColumn("_salt", when(~is_first, col("_salt")))
    return candidates_unsalted.withColumn(name, col("_salt").isNull() & is_first).drop(
        "_salt"
    )


def with_next_value(
    rows: DataFrame, keys: Sequence[str], value: Column, bucket: Column, name: str
) -> DataFrame:
    """Add a column ``name`` with the next greater ``value`` for the same key, or null on the key's last row.

    ``value`` must be non-null and unique within a key, and ``bucket`` must be non-decreasing in ``value``.
    The second window pass compares only the first and last row of each bucket across buckets.
    """
    rows = rows.withColumns({"_value": value, "_bucket": bucket})
    bucket_window = Window.partitionBy(*keys, "_bucket").orderBy("_value")
    next_value = lead("_value").over(bucket_window)
    rows = rows.withColumns(
        {name: next_value, "_place": row_number().over(bucket_window)}
    )
    is_interior = (col("_place") > 1) & col(name).isNotNull()
    rows = rows.withColumn("_bucket", when(is_interior, col("_bucket")))
    return rows.withColumn(name, coalesce(name, next_value)).drop(
        "_value", "_bucket", "_place"
    )


def asof_join_previous(
    rows: DataFrame,
    facts: DataFrame,
    keys: Sequence[str],
    on: str,
    bucket: Column,
    name: str,
) -> DataFrame:
    """Strict backward as-of join: add a struct column ``name`` with the key's latest fact with a lower ``on``.

    The struct contains ``on`` followed by the other non-key columns of ``facts``, which break ties in column
    order. It is null if there is no match; null keys and null ``on`` values never match. ``bucket`` must be a
    non-decreasing expression of ``on``. Each bucket is sorted independently, with the latest fact from
    earlier buckets carried forward.
    """
    value_columns = [column for column in facts.columns if column not in (*keys, on)]
    facts = facts.dropna(subset=[*keys, on]).select(
        *keys, on, struct(on, *value_columns).alias("_fact")
    )
    timeline = rows.unionByName(facts, allowMissingColumns=True).withColumn(
        "_bucket", bucket
    )
    bucket_keys = [*keys, "_bucket"]

    prior_buckets_window = (
        Window.partitionBy(*keys)
        .orderBy("_bucket")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carried_forward = (
        timeline.groupBy(*bucket_keys)
        .agg(F.max("_fact").alias("_last"), bool_or(isnull("_fact")).alias("_has_rows"))
        .withColumn("_handed_on", F.max("_last").over(prior_buckets_window))
        .filter("_has_rows")
    )
    rows_first_window = Window.partitionBy(*bucket_keys).orderBy(
        on, col("_fact").isNotNull()
    )
    running_window = rows_first_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        timeline.withColumn("_nearby", F.max("_fact").over(running_window))
        .filter(col("_fact").isNull())
        .join(carried_forward, bucket_keys, "left")
        .select(*rows.columns, coalesce("_nearby", "_handed_on").alias(name))
    )


def merge_spans(spans: DataFrame, keys: Sequence[str], gap: timedelta) -> DataFrame:
    """Merge each key's spans (``first_ts`` to ``last_ts``) that are at most ``gap`` apart.

    All other columns are summed. Spans must not overlap. They should be pre-aggregated into time buckets, so
    that the number of spans per key is bounded by the time range regardless of event volume.
    """
    sum_columns = [
        column
        for column in spans.columns
        if column not in (*keys, "first_ts", "last_ts")
    ]
    time_window = Window.partitionBy(*keys).orderBy("first_ts")
    exceeds_gap = col("first_ts") > lag("last_ts").over(time_window) + lit(gap)
    return (
        spans.withColumn("_after_pause", exceeds_gap)
        .withColumn("_span", count_if("_after_pause").over(time_window))
        .groupBy(*keys, "_span")
        .agg(
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            *(F.sum(column).alias(column) for column in sum_columns),
        )
        .drop("_span")
    )


def exact_median(
    rows: DataFrame, keys: Sequence[str], value: str, name: str
) -> DataFrame:
    """Compute the exact median of each key's non-null values as the column ``name``.

    For an even count, the two middle values are averaged. Spark's ``median`` holds all of a key's distinct
    values in one task's memory. This instead counts values, buckets them by their floor and sorts only
    within the buckets that contain a middle value.
    """
    counts = (
        rows.filter(col(value).isNotNull())
        .groupBy(*keys, value)
        .agg(count("*").alias("_n"))
    )
    counts = counts.select(
        struct(*keys).alias("_key"), floor(value).alias("_whole"), value, "_n"
    )

    def contains_median_rank(preceding_count: Column) -> Column:
        return (2 * preceding_count <= col("_total")) & (
            2 * (preceding_count + col("_n")) >= col("_total")
        )

    key_window = Window.partitionBy("_key")
    median_buckets = (
        counts.groupBy("_key", "_whole")
        .agg(F.sum("_n").alias("_n"))
        .withColumn("_total", F.sum("_n").over(key_window))
        .withColumn(
            "_before", F.sum("_n").over(key_window.orderBy("_whole")) - col("_n")
        )
        .filter(contains_median_rank(col("_before")))
        .drop("_n")
    )
    offset_in_bucket = F.sum("_n").over(
        Window.partitionBy("_key", "_whole").orderBy(value)
    ) - col("_n")
    return (
        counts.join(median_buckets, ["_key", "_whole"])
        .withColumn("_before", col("_before") + offset_in_bucket)
        .filter(contains_median_rank(col("_before")))
        .groupBy("_key")
        .agg(avg(value).cast("double").alias(name))
        .select("_key.*", name)
    )
