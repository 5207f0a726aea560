"""Many-to-one join helpers that tolerate skewed keys and avoid shuffling unmatched rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
    shiftrightunsigned,
    when,
    xxhash64,
)

# The filter in ``split_by_bloom_filter`` has at most 2 ** 19 rows of four 64-bit words, regardless of key count.
_BLOCK_BITS, _WORDS = 19, 4


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    salt: Column | None = None,
) -> DataFrame:
    """Join ``df``, which may be arbitrarily skewed, to a ``lookup_df`` with one row per key.

    Adaptive query execution (AQE) broadcasts the lookup table if it is small at runtime, and otherwise splits
    skewed partitions across tasks. It can only do so when both join inputs come directly from a shuffle. A table
    just aggregated on the join keys would reuse its partitioning, leaving the entire hot key in one task.
    Adding a hash of the keys to the join condition forces both sides to shuffle.

    Rows that need no match can be given a non-null ``salt``. They never match and are distributed by its value.
    """
    # One hash bit is enough and adds negligible shuffle data. Only salted rows have the second bit set.
    key_hash = xxhash64(*keys).bitwiseAND(1)
    salted_hash = (
        key_hash
        if salt is None
        else when(salt.isNull(), key_hash).otherwise(F.hash(salt).bitwiseOR(2))
    )
    salted_df = df.withColumn("_digest", salted_hash)
    return salted_df.join(
        lookup_df.withColumn("_digest", key_hash), ["_digest", *keys], how
    ).drop("_digest")


def split_by_bloom_filter(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows that may match ``lookup_df`` and rows that definitely do not.

    Only a Bloom filter of bounded size is broadcast, so the first result still needs an exact join. The false positive
    rate is under 1% for ten million keys and rises gradually beyond that. Null keys compare equal. Both inputs must
    be deterministic.
    """
    if df.select(*keys).dtypes != lookup_df.select(*keys).dtypes:
        # Skip the filter, because equal values of different types hash differently.
        return df, df.limit(0)
    key_hash = xxhash64(*keys)
    block_id = shiftrightunsigned(key_hash, 64 - _BLOCK_BITS)
    bit_positions = (
        shiftright(key_hash, 6 * word).bitwiseAND(63).cast("int")
        for word in range(_WORDS)
    )
    masks = {
        f"_word{n}": call_function("shiftleft", lit(1).cast("long"), pos)
        for n, pos in enumerate(bit_positions)
    }
    bloom_filter = lookup_df.groupBy(block_id.alias("_block")).agg(
        *(bit_or(mask).alias(word) for word, mask in masks.items())
    )
    may_match = [
        block_id == col("_block"),
        *(col(word).bitwiseAND(mask) != 0 for word, mask in masks.items()),
    ]
    return df.join(broadcast(bloom_filter), may_match, "semi"), df.join(
        broadcast(bloom_filter), may_match, "anti"
    )


def anti_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    use_broadcast: bool = False,
) -> DataFrame:
    """Return the rows of ``df`` whose keys are not in ``lookup_df``. Null keys never match.

    The lookup keys are broadcast if ``use_broadcast`` is set. Otherwise only rows that pass a Bloom filter are shuffled.
    """
    lookup_df = lookup_df.select(*keys)
    if use_broadcast:
        return df.join(broadcast(lookup_df), list(keys), "left_anti")
    candidate_df, unmatched_df = split_by_bloom_filter(df, lookup_df, keys)
    return unmatched_df.unionByName(
        lookup_join(candidate_df, lookup_df, keys, "left_anti")
    )
