"""Small test corpora and brute-force reference implementations of the operators. All text is synthetic."""

from collections.abc import Callable, Hashable, Iterable, Sequence
from itertools import combinations
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.brute_force import shortest_distances, build_adjacency

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = "row digest node size score ids key shard slot spans secrets personal_data _digest _metadata a.b".split()


def random_text(
    seed: int, n_words: int, alphabet: str = "abcdefghijklmnopqrstuvwxyzé"
) -> str:
    """Generate random words of three to seven letters."""
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(3, 7))) for _ in range(n_words)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit("theirs").alias(name) for name in CONFLICTING_COLUMNS))


def make_documents(
    spark: SparkSession, rows: Iterable[tuple], id_column: str = "doc_id"
) -> DataFrame:
    """Build a three-partition DataFrame from (id, text[, lang]) tuples and add ``CONFLICTING_COLUMNS``."""
    schema = pa.schema(
        {id_column: pa.int64(), "text": pa.string(), "lang": pa.string()}
    )
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return with_conflicting_columns(spark.createDataFrame(table).repartition(3))


def sorted_tuples(rows: DataFrame | Iterable[tuple]) -> list[tuple]:
    """Return the rows as tuples in a deterministic order."""
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )


def build_pairwise_links[Item](
    items: Sequence[Item], are_linked: Callable[[Item, Item], bool]
) -> dict[Hashable, set]:
    """Build adjacency sets over item indices by testing every pair with ``are_linked``."""
    return build_adjacency(
        pair
        for pair in combinations(range(len(items)), 2)
        if are_linked(*(items[i] for i in pair))
    )


def min_component_ids(
    ids: Sequence[int | None], adjacency: dict[Hashable, set]
) -> list[int | None]:
    """Return, for each index, the smallest non-null ID in its connected component."""
    components = (shortest_distances(adjacency, index) for index in range(len(ids)))
    return [
        min((ids[i] for i in component if ids[i] is not None), default=None)
        for component in components
    ]
