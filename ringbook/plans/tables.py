"""Load, validate and modify stored tables."""

from contextlib import AbstractContextManager
from datetime import date, datetime, timedelta
from importlib import resources
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_remove,
    array_size,
    col,
    count,
    count_if,
    lit,
    struct,
    when,
)

from ringbook import programme, schemas
from ringbook.errors import SchemaError
from ringbook.functions.calendar import timestamp_ntz_lit, week_of_date
from ringbook.functions.logic import named
from ringbook.jobs import admissions, erasure, maintenance, sync
from ringbook.jobs.replay import catch_up
from ringbook.jobs.runs import run_morning
from ringbook.operators import changes, constraints
from ringbook.operators.dictionary import read_dictionary
from ringbook.operators.joins import split_by_bloom_filter
from ringbook.plans.common import DAY_BEFORE, ORIGIN, RUN_DATE, create_scratch_store
from ringbook.reports.operations import compute_control_totals
from ringbook.sources.inputs import InputTables, read
from ringbook.sources.sql import get_table_readers, run_statement
from ringbook.sources.store import Store
from ringbook.sources.table import collect_dates
from ringbook.staging import checkpoint

# Admission form columns required for table maintenance, with their declared types.
_MAINTENANCE_COLUMNS = {
    "uuid": "uuid",
    "pid": "text",
    "enr_week": "smallint",
    "enr_date": "date",
    "submitted_at": "timestamp",
}

_ALL_CALLS_SQL = (
    "SELECT uuid, pid, phone, language, site, call_type, phone_type FROM calls"
)


def _read_change_feed(inputs: InputTables, op: str) -> DataFrame:
    return inputs["ledger_changes"].filter(changes.is_op(op))


def _statement_path(name: str) -> AbstractContextManager[Path]:
    return resources.as_file(
        resources.files(__package__) / "statements" / f"{name}.sql"
    )


def sql_source(
    spark: SparkSession, data_dir: str, run_date: date = DAY_BEFORE
) -> DataFrame:
    """Select the run date's retries using a SQL file, which takes precedence over inline SQL."""
    with _statement_path("retries") as sql_path:
        return run_statement(
            spark,
            get_table_readers(InputTables(spark, data_dir)),
            sql_path,
            _ALL_CALLS_SQL,
            {"run_date": run_date},
        )


def live_store_sql(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Run the same SQL query on the stored ledger and the case table before and after the morning job."""
    inputs = InputTables(spark, data_dir)
    store = Store.scratch(spark)

    def run_status_query(stage: str) -> DataFrame:
        with _statement_path("ledger_by_status") as sql_path:
            return run_statement(
                spark, get_table_readers(inputs, store), sql_path
            ).select(lit(stage).alias("stage"), "*")

    store.ledger.overwrite(inputs["calls"])
    before = checkpoint(run_status_query("before"))
    run_morning(store, inputs, inputs["responses"], run_date, ORIGIN)
    return before.union(run_status_query("after"))


def table_scan(spark: SparkSession, data_dir: str, name: str = "calls") -> DataFrame:
    """Read the named table with its stored schema."""
    return InputTables(spark, data_dir).as_stored(name)


def ledger_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the ledger, write it partitioned by date, and return control totals for the stored table."""
    store = Store.scratch(spark)
    maintenance.load_ledger(store, table_scan(spark, data_dir, "calls"))
    return compute_control_totals(store.ledger.read())


def append_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the change feed's inserts batch by batch, and return why each batch was accepted or rejected."""
    inputs = InputTables(spark, data_dir)
    return maintenance.append_batches(
        create_scratch_store(inputs), _read_change_feed(inputs, changes.INSERT)
    )


def insert_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the change feed rows whose uuid is not in the ledger, and return them."""
    inputs = InputTables(spark, data_dir)
    return maintenance.insert_from_feed(
        create_scratch_store(inputs), _read_change_feed(inputs, changes.INSERT)
    )


def update_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the change feed's updates, and return the matched rows with a flag for whether each changed."""
    inputs = InputTables(spark, data_dir)
    store = create_scratch_store(inputs)
    updates = _read_change_feed(inputs, changes.UPDATE).select(
        "change_id", "uuid", *schemas.FEED_UPDATABLE_COLUMNS
    )
    maintenance.update_rows(store, updates, order="change_id")
    values = struct(*schemas.FEED_UPDATABLE_COLUMNS)
    return (
        updates.groupBy("uuid")
        .agg(count("*").alias("n_updates"))
        .join(inputs["calls"].select("uuid", values.alias("before")), "uuid")
        .join(store.ledger.read(), "uuid")
        .withColumn("changed", values != col("before"))
        .select(
            "uuid",
            "pid",
            "date",
            *schemas.FEED_UPDATABLE_COLUMNS,
            "n_updates",
            "changed",
        )
    )


def delete_by_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the change feed's deletes, and return one record per deleted row."""
    inputs = InputTables(spark, data_dir)
    return maintenance.delete_rows(
        create_scratch_store(inputs), _read_change_feed(inputs, changes.DELETE)
    )


def ledger_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the whole change feed in order, and return the merged ledger."""
    inputs = InputTables(spark, data_dir)
    store = create_scratch_store(inputs)
    maintenance.merge_changes(store, inputs["ledger_changes"])
    return store.ledger.read()


def mutation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the rows supplied in each change feed batch with the rows it would affect."""
    return changes.audit_batches(*read(spark, data_dir, "ledger_changes", "calls"))


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count not-null and key constraint violations in the forms, and in the ledger if all inserts were applied."""
    inputs = InputTables(spark, data_dir)
    ledger_with_inserts = inputs["calls"].unionByName(
        _read_change_feed(inputs, changes.INSERT), allowMissingColumns=True
    )
    ledger_violations = constraints.count_violations(
        ledger_with_inserts, constraints.LEDGER_CONSTRAINTS
    )
    form_violations = constraints.count_violations(
        inputs["enrollments"], constraints.PID_KEY_CONSTRAINTS
    )
    return ledger_violations.select(lit("calls").alias("table_name"), "*").union(
        form_violations.select(lit("enrollments"), "*")
    )


def table_from_dictionary(
    spark: SparkSession, data_dir: str, key: str = "pid"
) -> DataFrame:
    """Build the typed table of admission forms from the data dictionary, and return its profile."""
    tables = read(spark, data_dir, "data_dictionary", "enrollments")
    return admissions.build_table(Store.scratch(spark), "admissions", *tables, key)


def drop_column(
    spark: SparkSession, data_dir: str, names: tuple[str, ...] = ("note", "opt_out")
) -> DataFrame:
    """Drop the named columns from the stored ledger if they exist, and return the resulting table."""
    table = Store.scratch(spark).ledger
    table.overwrite(*read(spark, data_dir, "calls"))
    for name in names:
        table = maintenance.drop_column(table, name)
    return table.read()


def form_table_upkeep(
    spark: SparkSession, data_dir: str, loaded_until: datetime = datetime(2024, 1, 1)
) -> DataFrame:
    """Maintain a table of typed admission forms through append, update, insert and delete, and return it."""
    inputs = InputTables(spark, data_dir)
    store = Store.scratch(spark)
    declared_types = {
        column.db_name: column.dtype
        for column in read_dictionary(inputs["data_dictionary"])
    }
    if missing_columns := sorted(_MAINTENANCE_COLUMNS.items() - declared_types.items()):
        raise SchemaError(
            f"the dictionary does not declare {', '.join(map(' as '.join, missing_columns))}"
        )
    admissions.build_table(
        store, "admissions", inputs["data_dictionary"], inputs["enrollments"]
    )
    forms = admissions.quarantine_key_violations(
        store,
        "forms",
        store.table("admissions").read(),
        constraints.UUID_KEY_CONSTRAINTS,
    )

    week = week_of_date(col("enr_date"))
    corrected_week = when(week.between(1, programme.WEEK_COUNT), week).alias("enr_week")
    store.save("forms", forms.limit(0))
    maintenance.append_rows(
        store,
        forms.filter(col("submitted_at") < timestamp_ntz_lit(loaded_until)),
        "forms",
    )
    maintenance.update_rows(
        store, forms.dropna(subset="enr_date").select("uuid", corrected_week), "forms"
    )
    maintenance.insert_missing(store, forms, "forms")
    store.save(
        "deleted_forms",
        maintenance.delete_rows(
            store, forms.join(inputs["patients"], "pid", "anti"), "forms"
        ),
    )

    stored_forms = store.stored("forms").read()
    n_filled = array_size(
        array_remove(array(*(named(name).isNull() for name in declared_types)), True)
    )
    return stored_forms.select(
        *_MAINTENANCE_COLUMNS, n_filled.cast("long").alias("n_filled")
    )


def ledger_write_back(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Backfill a copy of the master ledger's last four weeks, and write it back after concurrent edits to the master."""
    inputs = InputTables(spark, data_dir)
    master = create_scratch_store(inputs)
    store = Store.scratch(spark)
    sync.pull_ledger(
        store,
        master,
        [
            day
            for day in collect_dates(inputs["calls"])
            if day >= run_date - timedelta(weeks=4)
        ],
    )
    catch_up(store, sync.mirror(store, sync.LEDGER_TABLE).read(), inputs, regroup=False)
    maintenance.merge_changes(master, inputs["ledger_changes"])
    count_exprs = count("*").alias("n_written"), count_if(
        col("outcome") == "conflict"
    ).alias("n_conflicts")
    push_results = sync.push(store, master)
    candidates, unmatched = split_by_bloom_filter(
        master.ledger.read(), push_results, ["uuid"]
    )
    with_counts = candidates.join(
        push_results.groupBy("uuid").agg(*count_exprs), "uuid", "left"
    )
    return with_counts.unionByName(unmatched, allowMissingColumns=True).fillna(
        0, ["n_written", "n_conflicts"]
    )


def consent_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase non-consenting carers' phone numbers from copies of five tables, and list the changed rows."""
    return erasure.erase_withdrawn_patients(
        Store.scratch(spark), InputTables(spark, data_dir)
    )
