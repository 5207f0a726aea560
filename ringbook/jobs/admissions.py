"""Build a typed table of forms from a data dictionary."""

import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, isnotnull, isnull, struct

from ringbook.operators import dictionary
from ringbook.operators.constraints import (
    PID_KEY_CONSTRAINTS,
    UUID_KEY_CONSTRAINTS,
    Constraints,
)
from ringbook.schemas import LONG, STRING, columns
from ringbook.sources.store import Store
from ringbook.staging import checkpoint, stage

CONSTRAINTS_BY_KEY = {"pid": PID_KEY_CONSTRAINTS, "uuid": UUID_KEY_CONSTRAINTS}

_PROFILE_SCHEMA = columns(
    position=LONG,
    db_name=STRING,
    dtype=STRING,
    n_filled=LONG,
    n_distinct=LONG,
    n_unreadable=LONG,
)


def build_table(
    store: Store,
    table_name: str,
    data_dictionary: DataFrame,
    forms: DataFrame,
    key: str = "pid",
) -> DataFrame:
    """Overwrite ``table_name`` with the deduplicated forms cast to their declared types, and return its profile.

    With ``pid`` as the key, ``uuid`` must be unique too; with ``uuid``, a patient may have several forms.
    Key violations are quarantined under the table's name. If the dictionary has no columns, the table is removed.
    """
    declared_columns = dictionary.read_dictionary(data_dictionary)
    valid_forms = quarantine_key_violations(
        store, table_name, checkpoint(forms.distinct()), CONSTRAINTS_BY_KEY[key]
    )
    if not declared_columns:
        store.table(table_name).clear()
        return store.spark.createDataFrame([], _PROFILE_SCHEMA)

    cast_observation = Observation()
    typed_forms = store.save(
        table_name,
        dictionary.cast_declared_columns(
            valid_forms, declared_columns, cast_observation
        ),
    )

    failure_counts = cast_observation.get
    profile_rows = [
        column._asdict() | {"n_unreadable": failure_counts[str(column.position)]}
        for column in declared_columns
    ]
    return (
        store.spark.createDataFrame(pa.Table.from_pylist(profile_rows))
        .join(
            dictionary.count_values(typed_forms, declared_columns), "position", "left"
        )
        .select(_PROFILE_SCHEMA.names)
        .fillna(0)
    )


def quarantine_key_violations(
    store: Store, table_name: str, forms: DataFrame, constraints: Constraints
) -> DataFrame:
    """Overwrite the table's quarantine with the forms that violate a key constraint, and return the valid forms."""
    duplicate_keys = stage(dictionary.find_duplicate_keys(forms, constraints))
    flagged = dictionary.flag_key_violations(
        forms.select(*constraints.keys, struct("*").alias("form")),
        duplicate_keys.join_side,
        constraints,
    )
    if not duplicate_keys.is_small:
        flagged = checkpoint(flagged)
    invalid_forms = flagged.filter(isnotnull("reason")).withColumn(
        "form", col("form").withField("reason", col("reason"))
    )
    store.quarantine(table_name).overwrite(invalid_forms.select("form.*"))
    return flagged.filter(isnull("reason")).select("form.*")
