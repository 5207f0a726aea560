"""Approximate aggregates from fixed-size sketches, built map-side so that raw rows are never shuffled."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    broadcast,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    struct,
    unix_date,
    xxhash64,
)

from ringbook.programme import SLOTS

# A HyperLogLog sketch with 2**14 registers has a standard error below 1%.
_REGISTER_BITS = 14

# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000


def estimate_rolling_reach(calls: DataFrame, days: int = 28) -> DataFrame:
    """Estimate the distinct patients and phones listed over the trailing ``days`` days, per site and date."""
    source_cols = {"approx_patients": "pid", "approx_phones": "phone"}
    sketches = (
        hll_sketch_agg(xxhash64(source), _REGISTER_BITS).alias(name)
        for name, source in source_cols.items()
    )
    daily = calls.groupBy("site", "date").agg(count("*").alias("n_rows"), *sketches)
    window = (
        Window.partitionBy("site").orderBy(unix_date("date")).rangeBetween(1 - days, 0)
    )
    return daily.select(
        "site",
        "date",
        F.sum("n_rows").over(window).alias("n_rows"),
        *(
            hll_sketch_estimate(hll_union_agg(name).over(window)).alias(name)
            for name in source_cols
        ),
    )


def estimate_duration_quantiles(
    calls: DataFrame, percentiles: tuple[int, ...] = (10, 50, 90, 99)
) -> DataFrame:
    """Estimate listening duration percentiles per message. Each is an observed value, not an interpolation."""
    playbacks = (
        struct(
            *(
                col(f"{slot}_{field}").alias(field)
                for field in ("audio_file_name", "duration")
            )
        )
        for slot in SLOTS
    )
    quantiles = percentile_approx(
        "duration", [percentile / 100 for percentile in percentiles], _QUANTILE_ACCURACY
    )
    return (
        calls.filter("actual_call")
        .select(inline(array(*playbacks)))
        .filter(col("audio_file_name").isNotNull() & (col("duration") > 0))
        .groupBy("audio_file_name")
        .agg(count("*").alias("n_values"), quantiles.alias("seconds"))
        .withColumn("percent", lit(list(percentiles)))
        .select("audio_file_name", "n_values", inline(arrays_zip("percent", "seconds")))
        .select("audio_file_name", "percent", "n_values", "seconds")
    )


def find_frequent_callers(events: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return the phone numbers that account for more than ``min_share`` of the logged events.

    Duplicates are counted because they also add load. A frequent-items sketch yields at most ``2 / min_share``
    candidates with no false negatives. A second scan counts only those candidates to remove false positives.
    """
    phones = events.select(col("callerNumber").alias("phone")).filter(
        col("phone").isNotNull()
    )
    candidates = phones.freqItems(["phone"], min_share / 2).select(
        explode("phone_freqItems").alias("phone")
    )
    return (
        phones.join(broadcast(candidates), "phone", "left_semi")
        .groupBy("phone")
        .agg(count("*").alias("approx_events"))
        .withColumn("n_total", phones.agg(count("*")).scalar())
        .filter(col("approx_events") > min_share * col("n_total"))
    )
