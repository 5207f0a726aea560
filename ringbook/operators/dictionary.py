"""Convert raw forms into the typed table defined by a data dictionary."""

from collections import Counter
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import (
    array_join,
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    lit,
    nullif,
)

from ringbook.errors import SchemaError
from ringbook.functions.logic import with_pushdown_barrier, true_condition_names
from ringbook.functions.text import parse_json_strict
from ringbook.functions.typed import DTYPES, is_unparseable, cast_to_dtype
from ringbook.operators.constraints import Constraints
from ringbook.operators.joins import lookup_join


class ColumnDefinition(NamedTuple):
    """A column declared in a data dictionary."""

    position: int
    db_name: str
    dtype: str


def read_dictionary(dictionary: DataFrame) -> list[ColumnDefinition]:
    """Return the column definitions in order. Raises ``SchemaError`` on an unknown dtype or duplicate name."""
    column_defs = sorted(
        ColumnDefinition(*row)
        for row in dictionary.select(*ColumnDefinition._fields).collect()
    )
    if unknown_dtypes := sorted(
        {column.dtype for column in column_defs} - DTYPES.keys()
    ):
        raise SchemaError(f"unknown dtype: {', '.join(unknown_dtypes)}")
    if duplicate_names := [
        name
        for name, n in Counter(column.db_name for column in column_defs).items()
        if n > 1
    ]:
        raise SchemaError(f"repeated db_name: {', '.join(duplicate_names)}")
    return column_defs


def find_duplicate_keys(forms: DataFrame, constraints: Constraints) -> DataFrame:
    """Return the duplicated values in each key column, as rows of ``key`` and ``value``."""
    key_values = forms.unpivot([], list(constraints.keys), "key", "value").dropna()
    return (
        key_values.groupBy("key", "value")
        .count()
        .filter(col("count") > 1)
        .drop("count")
    )


def flag_key_violations(
    forms: DataFrame, duplicate_keys: DataFrame, constraints: Constraints
) -> DataFrame:
    """Add ``reason``: the constraints a row violates, or null. Every row matching ``duplicate_keys`` is flagged."""
    flagged = forms
    violations = {f"null_{name}": isnull(name) for name in constraints.not_null}
    for name in constraints.keys:
        flag_col = f"shared_{name}"
        duplicate_values = duplicate_keys.filter(col("key") == name).select(
            col("value").alias(name)
        )
        flagged = lookup_join(
            flagged, duplicate_values.withColumn(flag_col, lit(True)), [name]
        )
        violations[flag_col] = col(flag_col)
    reason = nullif(array_join(true_condition_names(violations), ","), lit(""))
    return flagged.select(*forms.columns, reason.alias("reason"))


def with_parsed_answers(forms: DataFrame) -> DataFrame:
    """Parse the JSON object in ``form`` into an ``answers`` map, which is null for invalid JSON."""
    return forms.withColumn(
        "answers",
        with_pushdown_barrier(parse_json_strict(col("form"), "map<string, string>")),
    )


def cast_declared_columns(
    forms: DataFrame, column_defs: list[ColumnDefinition], parse_errors: Observation
) -> DataFrame:
    """Select and cast each declared column, reading it from ``forms`` if present and otherwise from the answers.

    Unparseable values become null. The action that computes the result also counts them by column position
    in the ``parse_errors`` observation, which avoids parsing the forms twice.
    """
    raw_cols, typed_cols, error_counts = [], [], []
    for position, name, dtype in column_defs:
        raw_value = (
            col(name).cast("string") if name in forms.columns else col("answers")[name]
        )
        raw_name = f"raw_{position}"
        typed_name = f"typed_{position}"
        raw_cols.append(raw_value.alias(raw_name))
        typed_cols.append(cast_to_dtype(col(raw_name), dtype).alias(typed_name))
        error_counts.append(
            count_if(is_unparseable(col(raw_name), col(typed_name))).alias(
                str(position)
            )
        )
    return (
        with_parsed_answers(forms)
        .select(*raw_cols)
        .select("*", *typed_cols)
        .observe(parse_errors, *error_counts)
        .select(
            *(
                col(f"typed_{column.position}").alias(column.db_name)
                for column in column_defs
            )
        )
    )


def count_values(typed_df: DataFrame, column_defs: list[ColumnDefinition]) -> DataFrame:
    """Count non-null and distinct values per column ``position``. All-null columns are omitted."""
    positions = [str(column.position) for column in column_defs]
    string_df = typed_df.toDF(*positions).select(
        *(col(name).cast("string") for name in positions)
    )
    return (
        string_df.unpivot([], positions, "position", "value")
        .dropna()
        .groupBy(col("position").cast("long").alias("position"))
        .agg(count("*").alias("n_filled"), count_distinct("value").alias("n_distinct"))
    )
