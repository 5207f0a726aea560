"""Strict casting of raw form values to the types that a data dictionary can declare."""

from pyspark.sql import Column
from pyspark.sql.functions import lower, trim, when
from pyspark.sql.types import DataType, DecimalType, ShortType

from ringbook import schemas

_INTEGER_PATTERN = "[+-]?[0-9]+"
_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"

# Maps each supported type to its Spark type and validation regex. Spark's casts alone are too
# lenient: they accept "yes" as a boolean and "2024" as a date.
DTYPES: dict[str, tuple[DataType, str | None]] = {
    "text": (schemas.STRING, None),
    "uuid": (schemas.STRING, "[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}"),
    "smallint": (ShortType(), _INTEGER_PATTERN),
    "integer": (schemas.INT, _INTEGER_PATTERN),
    "numeric": (DecimalType(18, 3), r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)"),
    "boolean": (schemas.BOOLEAN, "true|false"),
    "date": (schemas.DATE, _DATE_PATTERN),
    "timestamp": (schemas.TIMESTAMP_NTZ, _DATE_PATTERN + " [0-9]{2}:[0-9]{2}:[0-9]{2}"),
}


def cast_to_dtype(raw: Column, dtype: str) -> Column:
    """Cast a raw value to its declared type, or return null if invalid. Spaces are trimmed except for ``text``."""
    spark_type, pattern = DTYPES[dtype]
    if pattern is None:
        return raw
    trimmed = trim(raw)
    value = lower(trimmed) if dtype == "uuid" else trimmed.try_cast(spark_type)
    return when(trimmed.rlike(rf"\A(?i:{pattern})\z"), value)


def is_unparseable(raw: Column, typed: Column) -> Column:
    """True if the raw value is not blank but its cast returned null."""
    return typed.isNull() & (trim(raw) != "")
