"""Helpers for running Arrow-based functions in Spark tasks over a text column, partitions or groups."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.types import DataType

from ringbook.llm.texts import BLOCK_BYTES, iter_block_slices

Batches = Iterator[pa.RecordBatch]


def _add_package_to_worker_path(df: DataFrame) -> None:
    """Add the package root to the workers' ``PYTHONPATH`` in case the package is not installed."""
    environment = df.sparkSession.sparkContext.environment
    root = str(Path(__file__).parents[2])
    paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if root not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*paths, root])


def annotate(
    df: DataFrame,
    compute_columns: Callable[[pa.Array], list[pa.Array]],
    schema: str,
    column: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``compute_columns`` to blocks of a string or binary column.

    Only that column is sent to Python, and there is no shuffle. Existing columns with the same names are replaced.
    """
    _add_package_to_worker_path(df)
    return_type = DataType.fromDDL(schema)
    names = return_type.fieldNames()

    def annotate_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for block in iter_block_slices(texts, block_bytes):
                yield pa.StructArray.from_arrays(compute_columns(texts[block]), names)
            pa.default_memory_pool().release_unused()

    # Mark the UDF nondeterministic, or Spark would re-evaluate it for each filter on its result.
    result_col = arrow_udf(annotate_batches, return_type).asNondeterministic()(column)
    return df.withColumn(names[0], result_col).withColumns(
        {name: col(names[0])[name] for name in names}
    )


def map_batches(
    df: DataFrame, transform: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``transform`` to the Arrow batches of each partition."""
    _add_package_to_worker_path(df)

    def transform_partition(batches: Batches) -> Batches:
        yield from transform(batches)
        # Workers are reused across stages, and Arrow's pool would otherwise retain the memory of its largest batches.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(transform_partition, schema)


def map_groups(
    df: DataFrame,
    keys: list[str],
    transform: Callable[[pa.Table], Batches],
    schema: str,
) -> DataFrame:
    """Apply ``transform`` to each group as a single Arrow table. The caller must bound the group size."""
    _add_package_to_worker_path(df)

    def transform_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from transform(pa.Table.from_batches(batches))

    return df.groupBy(*keys).applyInArrow(transform_group, schema)
