"""Small combinators for conditions and aggregates."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    explode,
    lit,
    struct,
    when,
)


def named(name: str) -> Column:
    """Reference a column by its exact name, quoted so that it may contain dots or backticks."""
    return col(f"`{name.replace('`', '``')}`")


def holds(condition: Column) -> Column:
    """Return ``condition`` with null coalesced to false."""
    return coalesce(condition, lit(False))


def any_of(conditions: Iterable[Column]) -> Column:
    """True if at least one of the conditions is true."""
    return reduce(operator.or_, conditions, lit(False))


def true_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names of the true conditions, in input order."""
    return array_compact(
        array(*(when(condition, name) for name, condition in conditions.items()))
    )


def max_if_new(value: Column, is_new: Column) -> Column:
    """Aggregate to the group's maximum ``value`` if it occurs in a new row, otherwise null."""
    max_row = F.max(struct(value.alias("value"), is_new.alias("is_new")))
    return when(max_row["is_new"], max_row["value"])


def with_pushdown_barrier(value: Column) -> Column:
    """Wrap ``value`` in a generator so that downstream filters reuse the result instead of recomputing it.

    The optimiser pushes a filter below a projection by inlining the projected expression once per reference,
    which multiplies the cost of parsing. It does not inline the output of a generator.
    """
    return explode(array(value))
