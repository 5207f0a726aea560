"""Not-null and key constraints. Parquet does not enforce them, so jobs validate them before writing."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    isnull,
    lit,
    struct,
)
from pyspark.sql.types import StructType

from ringbook import schemas
from ringbook.errors import ConstraintError, SchemaError
from ringbook.functions.logic import any_of, true_condition_names


@dataclass(frozen=True)
class Constraints:
    """A table's constraints. Key constraints ignore nulls, so list the primary key in ``not_null`` too."""

    primary_key: str
    not_null: tuple[str, ...]
    unique: tuple[str, ...] = ()

    @property
    def keys(self) -> dict[str, str]:
        """Map each column that must be unique to its constraint type."""
        return {self.primary_key: "primary_key"} | dict.fromkeys(self.unique, "unique")


LEDGER_CONSTRAINTS = Constraints(
    primary_key="uuid", not_null=schemas.LEDGER_REQUIRED_COLUMNS
)
PID_KEY_CONSTRAINTS = Constraints(
    primary_key="pid", not_null=("pid",), unique=("uuid",)
)
UUID_KEY_CONSTRAINTS = Constraints(primary_key="uuid", not_null=("uuid",))


def has_required_nulls(
    required_columns: Sequence[str] = schemas.LEDGER_REQUIRED_COLUMNS,
) -> Column:
    """Return whether any required column is null. Empty strings do not count as null."""
    return any_of(isnull(name) for name in required_columns)


def null_columns_reason(
    required_columns: Sequence[str] = schemas.LEDGER_REQUIRED_COLUMNS,
) -> Column:
    """Build a quarantine reason listing the null columns, such as ``null_site,null_language``."""
    return array_join(
        true_condition_names(
            {f"null_{name}": isnull(name) for name in required_columns}
        ),
        ",",
    )


def count_violations(df: DataFrame, constraints: Constraints) -> DataFrame:
    """Count violations per constraint and column, including zeros. For keys, each repeat of a value counts as one."""

    def build_report(counts: dict[tuple[str, str], Column]) -> DataFrame:
        report_rows = (
            struct(
                lit(rule).alias("rule"),
                lit(column).alias("column_name"),
                n.alias("n_violations"),
            )
            for (rule, column), n in counts.items()
        )
        return df.agg(array(*report_rows).alias("lines")).select(inline("lines"))

    # Count nulls during the scan. Aggregate each key separately so its shuffle carries only that column.
    result = build_report(
        {("not_null", name): count_if(isnull(name)) for name in constraints.not_null}
    )
    for name, rule in constraints.keys.items():
        result = result.unionByName(
            build_report({(rule, name): count(name) - count_distinct(name)})
        )
    return result


def enforce_constraints(df: DataFrame, constraints: Constraints) -> None:
    """Raise ``ConstraintError`` if ``df`` violates any constraint."""
    violations = (
        count_violations(df, constraints).filter(col("n_violations") > 0).collect()
    )
    if violations:
        raise ConstraintError(
            {(row.rule, row.column_name): row.n_violations for row in violations}
        )


def require_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns from ``df``. Raises ``SchemaError`` on a missing column or type mismatch."""
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{field.name} is {actual_types.get(field.name, 'missing')}, declared {field.dataType.simpleString()}"
        for field in schema
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaError("; ".join(mismatches))
    return df.select(schema.names)


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Align ``df`` to ``schema`` by column name. Missing columns become null; unknown ones raise ``SchemaError``."""
    if unknown_columns := sorted(set(df.columns).difference(schema.names)):
        raise SchemaError(f"the table has no column {', '.join(unknown_columns)}")
    return df.to(schema)
