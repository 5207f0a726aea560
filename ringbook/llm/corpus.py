"""DataFrame helpers shared by the corpus operators."""

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    create_map,
    greatest,
    length,
    lit,
    md5,
    pmod,
    row_number,
    sequence,
    substring,
    unhex,
    xxhash64,
)

from ringbook.session import new_scratch_path


def checkpoint_to_parquet(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to Parquet in shared scratch storage and read it back, so the data survives executor loss."""
    path = new_scratch_path(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_digest() -> Column:
    """Return the 128-bit MD5 digest of ``text``. Keying on it processes duplicate texts once, regardless of id."""
    return unhex(md5("text"))


def index_array(n: Column) -> Column:
    """Return the array of indices from 0 to ``n`` - 1. ``n`` must be positive."""
    return sequence(lit(0).cast("long"), n - 1)


def deterministic_rand(*columns: Column | str) -> Column:
    """Return a pseudorandom number in [0, 1) hashed from the column values, so it is stable across retries."""
    return pmod(xxhash64(*columns), lit(1 << 52)) / (1 << 52)


def sample_training_passages(
    docs: DataFrame, label: Column, max_per_label: int, max_length: int
) -> list[Row]:
    """Collect a bounded training sample of ``label`` and ``passage`` rows, independent of input row order.

    For each label, sample up to ``max_per_label`` distinct texts and take one passage of up to ``max_length``
    characters from each, at a pseudorandom offset. Rows with a null label or text are skipped.
    """
    labelled = docs.select(label.alias("label"), "text").dropna()
    counts = (
        labelled.groupBy("label")
        .agg(approx_count_distinct("text").alias("n"))
        .collect()
    )
    if not counts:
        return []
    fractions = create_map(
        *(
            lit(value)
            for row in counts
            for value in (row.label, 1.5 * max_per_label / row.n)
        )
    )
    start = (
        deterministic_rand("text", lit(1))
        * greatest(length("text") - max_length, lit(0))
    ).cast("int") + 1
    sampled = labelled.filter(deterministic_rand("text") < fractions[col("label")])
    passages = sampled.select(
        "label", substring("text", start, max_length).alias("passage")
    ).distinct()
    rank = row_number().over(
        Window.partitionBy("label").orderBy(xxhash64("passage"), "passage")
    )
    return sorted(
        passages.withColumn("place", rank)
        .filter(col("place") <= max_per_label)
        .drop("place")
        .collect()
    )
