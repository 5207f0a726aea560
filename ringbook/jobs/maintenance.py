"""Load the ledger, and insert, update or delete rows by ``uuid`` in it or any other stored table.

A change writes only the affected rows, as an amendment (delta). ``compact`` merges amendments into the base files.
"""

import logging
from collections.abc import Collection
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count_if,
    isnull,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from ringbook import schemas
from ringbook.errors import ConstraintError, SchemaError
from ringbook.functions.logic import named
from ringbook.operators import changes
from ringbook.operators.constraints import (
    UUID_KEY_CONSTRAINTS,
    LEDGER_CONSTRAINTS,
    Constraints,
    conform_to_schema,
    enforce_constraints,
    has_required_nulls,
    null_columns_reason,
    require_schema,
)
from ringbook.operators.joins import lookup_join
from ringbook.sources.store import DATE_PARTITION_COLUMNS, LEDGER_TABLE, Store
from ringbook.sources.table import Table
from ringbook.staging import StagedRows, stage

log = logging.getLogger(__name__)

_JOURNAL_SCHEMA = StructType(
    [*schemas.LEDGER_CHANGES, *schemas.columns(was_stored=schemas.BOOLEAN)]
)


@dataclass(frozen=True)
class ChangeCount:
    """The number of rows submitted for a change, and the number that matched a target row."""

    expected: int
    affected: int

    @property
    def ok(self) -> bool:
        """Whether every submitted row matched a target row."""
        return self.expected == self.affected


def load_ledger(store: Store, calls: DataFrame) -> None:
    """Validate ``calls`` against the ledger's schema and constraints, then overwrite the ledger with them."""
    calls = require_schema(calls, schemas.LEDGER)
    enforce_constraints(calls, LEDGER_CONSTRAINTS)
    store.ledger.overwrite(calls)


def append_batches(store: Store, inserts: DataFrame) -> DataFrame:
    """Append or quarantine each ``batch_id`` as a unit, and return the validation result for each batch."""
    results = stage(changes.judge_batches(inserts, store.ledger.read()))
    checked_df = inserts.join(results.join_side, "batch_id")
    reason = when(col("n_incomplete") > 0, "incomplete_batch").otherwise(
        "clashing_batch"
    )
    rejected_df = checked_df.filter(~col("appended")).select(
        *inserts.columns, reason.alias("reason")
    )
    store.quarantine("batches").append_missing(rejected_df, ["change_id"])
    store.ledger.append(
        conform_to_schema(
            checked_df.filter("appended").select(*schemas.LEDGER_REQUIRED_COLUMNS),
            schemas.LEDGER,
        )
    )
    return results.rows


def _resolve_target_table(store: Store, name: str) -> tuple[Table, Constraints]:
    """Return the named table, with its stored schema, and the constraints that apply to it."""
    if name == LEDGER_TABLE:
        return store.ledger, LEDGER_CONSTRAINTS
    table = store.stored(name)
    schema = table.read().schema
    if "uuid" not in schema.names:
        raise SchemaError(f"the table {name} has no column uuid")
    return replace(table, schema=schema), UUID_KEY_CONSTRAINTS


def _cast_to_table_schema(
    rows: DataFrame, table: Table, order: str | None
) -> DataFrame:
    """Cast the input columns to the table's types. Raise on any unknown column other than ``order``."""
    if unknown_columns := sorted(set(rows.columns) - {*table.schema.names, order}):
        raise SchemaError(f"the table has no column {', '.join(unknown_columns)}")
    types = {field.name: field.dataType for field in (*rows.schema, *table.schema)}
    return rows.select(
        *(named(name).cast(types[name]).alias(name) for name in rows.columns)
    )


def _get_partition_dates(table: Table, rows: StagedRows) -> list[date] | None:
    return rows.dates if "date" in table.partitions else None


def append_rows(store: Store, rows: DataFrame, name: str = LEDGER_TABLE) -> int:
    """Append rows by column name and return the row count. Nothing is written if any row violates a constraint."""
    table, constraints = _resolve_target_table(store, name)
    staged = stage(
        conform_to_schema(_cast_to_table_schema(rows, table, None), table.schema)
    )
    enforce_constraints(
        staged.rows.unionByName(changes.named_rows(table.read(), staged.join_side)),
        constraints,
    )
    table.append(staged.rows, _get_partition_dates(table, staged))
    log.info("appended %d rows to %s", staged.count, name)
    return staged.count


def insert_missing(
    store: Store, offered: DataFrame, name: str = LEDGER_TABLE, order: str | None = None
) -> DataFrame:
    """Insert and return rows whose uuid is not in the table, keeping the first per uuid by the ``order`` column."""
    table, constraints = _resolve_target_table(store, name)
    null_counts = {
        column: count_if(isnull(column))
        for column in constraints.not_null
        if column in offered.columns
    }
    inserted = stage(
        changes.missing_rows(
            _cast_to_table_schema(offered, table, order), table.read(), order
        ),
        **null_counts,
    )
    _raise_on_violations(
        {
            ("not_null", column): inserted.totals.get(column, inserted.count)
            for column in constraints.not_null
        }
    )
    table.append(inserted.rows.to(table.schema), _get_partition_dates(table, inserted))
    log.info("inserted %d rows into %s", inserted.count, name)
    return inserted.rows


def insert_from_feed(store: Store, inserts: DataFrame) -> DataFrame:
    """Insert and return feed rows that are not yet in the ledger. Rows missing required values are quarantined."""
    incomplete_df = inserts.filter(has_required_nulls()).withColumn(
        "reason", null_columns_reason()
    )
    store.quarantine("changes").append_missing(incomplete_df, ["change_id"])
    return insert_missing(
        store,
        inserts.select(*schemas.LEDGER_REQUIRED_COLUMNS, "change_id").dropna(),
        order="change_id",
    )


def update_rows(
    store: Store, updates: DataFrame, name: str = LEDGER_TABLE, order: str | None = None
) -> ChangeCount:
    """Update the supplied columns of existing rows by ``uuid``, including null values. Nothing is inserted.

    If a uuid has several updates, the latest by the ``order`` column is applied; without ``order`` they are an error.
    Unmatched updates are counted and do not block the others.
    """
    table, constraints = _resolve_target_table(store, name)
    if partition_columns := sorted(set(updates.columns).intersection(table.partitions)):
        raise SchemaError(
            f"cannot update the partition column {', '.join(partition_columns)}"
        )
    n_updates = zeroifnull(F.sum("n_updates"))
    latest = stage(
        changes.last_updates(_cast_to_table_schema(updates, table, order), order),
        n_updates=n_updates,
    )

    columns = latest.rows.schema["new"].dataType.names
    null_counts = {
        column: count_if(col("new")[column].isNull())
        for column in constraints.not_null
        if column in columns
    }
    target_df = table.read().select("uuid", *table.partitions, struct("*").alias("old"))
    matched = stage(
        target_df.join(latest.join_side, "uuid"), n_updates=n_updates, **null_counts
    )
    count = ChangeCount(
        expected=latest.totals["n_updates"], affected=matched.totals["n_updates"]
    )
    key_violations = {
        ("primary_key", "uuid"): 0 if order else count.affected - matched.count
    }
    _raise_on_violations(
        {("not_null", column): matched.totals[column] for column in null_counts}
        | key_violations
    )

    values = (
        col("new" if column in columns else "old")[column].alias(column)
        for column in table.schema.names
    )
    changed_df = matched.rows.filter(
        col("new") != struct(*(col("old")[column].alias(column) for column in columns))
    )
    table.amend(
        changed_df.select(*values), "uuid", _get_partition_dates(table, matched)
    )
    level = logging.INFO if count.ok else logging.WARNING
    log.log(
        level,
        "%d of %d updates found their row in %s",
        count.affected,
        count.expected,
        name,
    )
    return count


def _raise_on_violations(violation_counts: dict[tuple[str, str], int]) -> None:
    if violations := {constraint: n for constraint, n in violation_counts.items() if n}:
        raise ConstraintError(violations)


def delete_rows(store: Store, keys: DataFrame, name: str = LEDGER_TABLE) -> DataFrame:
    """Delete rows by uuid, and return an ``entry`` built from the pid and uuid of each deleted row."""
    table, _ = _resolve_target_table(store, name)
    entry = concat_ws(
        "_", *(column for column in ("pid", "uuid") if column in table.schema.names)
    )
    deleted = stage(
        changes.named_rows(table.read(), keys).select(
            "uuid", *table.partitions, entry.alias("entry")
        )
    )
    if deleted.count:
        table.amend(
            deleted.rows.limit(0).to(table.schema),
            "uuid",
            _get_partition_dates(table, deleted),
            withdrawn=deleted.rows,
        )
    log.info("deleted %d rows from %s", deleted.count, name)
    return deleted.rows


def get_change_journal(store: Store) -> Table:
    """Return the journal of changes by uuid, recording whether the ledger had each uuid before its first change."""
    return store.table("change_journal", _JOURNAL_SCHEMA)


def merge_changes(store: Store, feed: DataFrame) -> None:
    """Merge a batch of the change feed into the ledger. Batches may arrive in any order.

    Changes are written to the journal before the ledger. This lets a late-arriving change be ordered among those
    already applied, and lets a rerun distinguish rows inserted by the feed from pre-existing ones.
    """
    invalid_df = feed.withColumn("reason", changes.unusable_reason()).filter(
        col("reason").isNotNull()
    )
    store.quarantine("changes").append_missing(invalid_df, ["change_id"])

    journal = get_change_journal(store)
    valid_df = feed.filter(col("op").isin(*changes.OPS) & col("uuid").isNotNull())
    existing = stage(changes.named_rows(store.ledger.read(), valid_df))
    history_df = lookup_join(
        journal.read(), valid_df.select("uuid").distinct(), ["uuid"], "left_semi"
    )
    if journal.exists():
        history_df = stage(history_df).rows
    net_changes = stage(
        changes.net_changes(valid_df, history_df, existing.rows).withColumn(
            "date", col("row.date")
        )
    )

    new_changes_df = valid_df.join(history_df, "change_id", "left_anti")
    journal.append(
        new_changes_df.join(net_changes.join_side.select("uuid", "was_stored"), "uuid")
    )
    upserts_df, deletes_df = changes.apply_net_changes(
        existing.rows, net_changes.join_side
    )
    store.ledger.amend(
        upserts_df, "uuid", {*existing.dates, *net_changes.dates}, withdrawn=deletes_df
    )


def compact(table: Table, dates: Collection[date] | None = None) -> None:
    """Rewrite a table, or the given date partitions, with all amendments merged and in as few files as size allows."""
    if dates is None:
        table.overwrite(table.read())
    else:
        table.replace_dates(
            table.read(dates).hint("rebalance", *table.partitions), dates, regroup=False
        )


def drop_column(table: Table, column: str) -> Table:
    """Rewrite a table without ``column`` if any of its files contain it. Return the table with its new schema."""
    if column in table.partitions:
        raise SchemaError(f"cannot drop the partition column {column}")
    df = table.read()
    if df.inputFiles():
        df = replace(table, schema=None).read()
    column_order = table.schema.names if table.schema else df.columns
    remaining = [
        name
        for name in dict.fromkeys(column_order + df.columns)
        if name != column and name in df.columns
    ]
    updated_table = replace(table, schema=df.select(*map(named, remaining)).schema)
    if column in df.columns:
        if table.partitions[:1] == DATE_PARTITION_COLUMNS:
            updated_table.replace_dates(df, table.dates(), regroup=False)
        else:
            updated_table.overwrite(df)
    return updated_table
