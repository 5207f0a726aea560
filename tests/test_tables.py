"""Tests for stored tables and the jobs that load and modify them."""

from dataclasses import replace
from itertools import count

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import expr

from ringbook import schemas
from ringbook.cli import main
from ringbook.errors import (
    ConstraintError,
    RingbookError,
    SchemaError,
    UnfinishedWriteError,
)
from ringbook.jobs import admissions, maintenance
from ringbook.jobs.maintenance import ChangeCount
from ringbook.sources.store import Store
from tests.brute_force import apply_changes
from tests.support import (
    DAY,
    SimulatedCrash,
    assert_same_rows,
    make_call,
    make_change,
    list_parquet_files,
    days,
    make_df,
    collect_by_key,
    collect_records,
    make_row,
    stop_before_write,
)

CALLS = [
    make_call("a", note="old", morning_at_queued=True),
    make_call("b"),
    make_call("c", date=days(-1), note=""),
]


@pytest.fixture
def loaded(spark, store):
    store.ledger.overwrite(make_df(spark, "calls", CALLS))
    return store


def test_load_ledger_preserves_values_and_is_idempotent(store, odd, odd_inputs):
    for _ in range(2):
        maintenance.load_ledger(store, odd_inputs.as_stored("calls"))
    assert_same_rows(store.ledger.read(), odd["calls"])
    assert store.ledger.read().schema == schemas.LEDGER


@pytest.mark.parametrize(
    ("spoil", "error"),
    [
        (lambda df: df.drop("note"), SchemaError),
        (lambda df: df.withColumn("date", df.date.cast("string")), SchemaError),
        (lambda df: df.withColumn("site", df.note), ConstraintError),
        (lambda df: df.union(df), ConstraintError),
    ],
    ids=["missing column", "wrong type", "null", "repeated key"],
)
def test_load_ledger_rejects_invalid_input_before_writing(spark, store, spoil, error):
    with pytest.raises(error):
        maintenance.load_ledger(store, spoil(make_df(spark, "calls", CALLS)))
    assert not store.ledger.exists()


def test_task_failure_during_write_leaves_table_unchanged(loaded):
    failing_df = loaded.ledger.read().withColumn(
        "note", expr("if(uuid = 'c', raise_error('lost'), 'new')")
    )
    with pytest.raises(Exception, match="lost"):
        loaded.ledger.replace_partitions(failing_df, regroup=False)
    assert_same_rows(loaded.ledger.read(), CALLS)


@pytest.mark.parametrize("partitions", [(), ("date",)], ids=["one folder", "by date"])
def test_table_is_recoverable_after_overwrite_fails_at_any_point(
    spark, store, partitions
):
    original_df = store.save("calls", make_df(spark, "calls", CALLS), partitions)
    with pytest.raises(Exception, match="lost"):
        store.save(
            "calls",
            original_df.withColumn(
                "note", expr("if(uuid = 'c', raise_error('lost'), 'new')")
            ),
            partitions,
        )
    assert_same_rows(store.stored("calls").read(), CALLS)

    with stop_before_write(1), pytest.raises(SimulatedCrash):
        store.save("calls", original_df.filter("uuid = 'c'"), partitions)
    with pytest.raises(UnfinishedWriteError):
        store.stored("calls").read()
    assert main(["recover", "calls", "--store", store.root]) == 0
    assert_same_rows(store.stored("calls").read(), CALLS[2:])
    assert list_parquet_files(store.root) == list_parquet_files(store.path("calls"))


def test_amendments_are_applied_in_order_on_read_and_merged_by_compaction(
    spark, loaded
):
    ledger = loaded.ledger
    base_files = list_parquet_files(loaded.ledger.path)
    for note in map(str, range(11)):
        ledger.amend(
            make_df(spark, "calls", [make_call("a", note=note)]), "uuid", [DAY]
        )
    ledger.amend(
        make_df(spark, "calls", [make_call("c", date=days(1))]),
        "uuid",
        withdrawn=make_df(spark, "calls", CALLS[1:]),
    )
    ledger.append(make_df(spark, "calls", [make_call("b", note="back")]), [DAY])
    expected = [
        make_call("a", note="10"),
        make_call("b", note="back"),
        make_call("c", date=days(1)),
    ]
    assert_same_rows(ledger.read(), expected)
    assert_same_rows(ledger.read([days(-1), days(1)]), expected[2:])
    assert base_files < list_parquet_files(ledger.path)

    maintenance.compact(ledger, ledger.dates())
    assert_same_rows(spark.read.parquet(ledger.path), expected)
    assert len(list_parquet_files(ledger.path)) == 2


def test_any_stored_table_supports_insert_update_and_delete_by_uuid(spark, store):
    def create_df(schema, *rows):
        return spark.createDataFrame(rows, schema)

    store.save(
        "forms",
        create_df(
            "pid string, uuid string, `age.months` smallint",
            ("A", "1", 7),
            ("N", None, 1),
        ),
    )
    assert (
        maintenance.append_rows(
            store, create_df("uuid string, pid string", ("2", "B")), "forms"
        )
        == 1
    )
    with pytest.raises(ConstraintError):
        maintenance.append_rows(
            store, create_df("uuid string", ("1",), ("9",)), "forms"
        )
    updates_df = create_df(
        "uuid string, `age.months` long", ("1", None), ("2", 8), ("9", 9)
    )
    assert maintenance.update_rows(store, updates_df, "forms") == ChangeCount(
        expected=3, affected=2
    )
    inserts_df = create_df("uuid string, pid string", ("2", "X"), ("3", "C"))
    assert maintenance.insert_missing(store, inserts_df, "forms").count() == 1
    assert collect_by_key(
        maintenance.delete_rows(store, create_df("uuid string", ("3",)), "forms"),
        "uuid",
        "entry",
    ) == {"3": "C_3"}
    assert sorted(store.stored("forms").read().collect()) == [
        ("A", "1", None),
        ("B", "2", 8),
        ("N", None, 1),
    ]


def test_append_ignores_temporary_files_from_interrupted_append(spark, loaded):
    new_calls_df = make_df(spark, "calls", [make_call("d")])
    new_calls_df.write.partitionBy("date").parquet(
        f"{loaded.ledger.path}/_temporary/0/task_202401150700_0001_m_000000"
    )
    loaded.ledger.append(new_calls_df)
    assert_same_rows(loaded.ledger.read(), [*CALLS, make_call("d")])


def test_interrupted_partition_swap_is_detected_and_recoverable(spark, store):
    # One date partition is deleted with its replacement still in staging; the other still holds the old data.
    store.ledger.overwrite(make_df(spark, "calls", [make_call("old", date=days(-1))]))
    make_df(spark, "calls", CALLS).write.partitionBy("date").parquet(
        f"{store.ledger.path}/.spark-staging-killed"
    )
    with pytest.raises(UnfinishedWriteError):
        store.ledger.read([DAY])

    assert main(["recover", "ledger", "--store", store.root]) == 0
    assert_same_rows(store.ledger.read(), CALLS)


def test_store_rejects_directory_with_unrelated_content(spark, loaded, odd_dir):
    with pytest.raises(RingbookError, match="not empty"):
        Store(spark, odd_dir)
    assert_same_rows(Store(spark, loaded.root).ledger.read(), CALLS)


@pytest.mark.parametrize("name", ["", "..", "a/b", "/etc"])
def test_store_rejects_path_traversal_in_table_name(store, name):
    with pytest.raises(RingbookError):
        store.table(name)


@pytest.mark.parametrize(
    ("write", "expected"),
    [
        (lambda table, df: table.append(df), [*CALLS, make_call("d")]),
        (lambda table, df: table.replace_partitions(df), [CALLS[2], make_call("d")]),
        (lambda table, df: table.replace_dates(df.limit(0), [DAY, days(-1)]), []),
    ],
    ids=["append", "replace", "empty"],
)
def test_table_copy_is_fully_materialized_on_first_write(spark, store, write, expected):
    ledger_copy = replace(store, origin=make_df(spark, "calls", CALLS)).ledger
    assert_same_rows(ledger_copy.read([DAY]), CALLS[:2])
    write(ledger_copy, make_df(spark, "calls", [make_call("d")]))
    assert_same_rows(ledger_copy.read(), expected)
    assert_same_rows(store.ledger.read(), expected)


def test_batch_is_appended_or_quarantined_in_full(spark, loaded):
    inserts = [
        make_change(1, "insert", "d", batch_id=1, site=""),
        make_change(2, "insert", "e", batch_id=2),
        make_change(3, "insert", "a", batch_id=2),
        make_change(4, "insert", "f", batch_id=3, site=None),
    ]
    maintenance.append_batches(loaded, make_df(spark, "ledger_changes", inserts))
    assert_same_rows(loaded.ledger.read(), [*CALLS, make_call("d", site="")])
    reasons = collect_by_key(loaded.quarantine("batches").read(), "uuid", "reason")
    assert reasons == {
        "e": "clashing_batch",
        "a": "clashing_batch",
        "f": "incomplete_batch",
    }


def test_missing_rows_are_inserted_once(spark, loaded):
    inserts = [
        make_change(2, "insert", "d", site="second"),
        make_change(1, "insert", "d", site="first"),
        make_change(0, "insert", "d", site=None),
        make_change(3, "insert", "a", site="other"),
    ]
    changes_df = make_df(spark, "ledger_changes", inserts)
    assert [
        maintenance.insert_from_feed(loaded, changes_df).count() for _ in range(2)
    ] == [1, 0]
    assert_same_rows(loaded.ledger.read(), [*CALLS, make_call("d", site="first")])
    assert collect_by_key(
        loaded.quarantine("changes").read(), "change_id", "reason"
    ) == {0: "null_site"}


def test_update_writes_nulls_never_inserts_and_rewrites_only_changed_partitions(
    spark, loaded
):
    unchanged_partition_files = list_parquet_files(
        f"{loaded.ledger.path}/date={days(-1)}"
    )
    updates_df = spark.createDataFrame(
        [("a", None), ("c", ""), ("unknown", "x"), (None, "x")],
        "uuid string, note string",
    )
    assert maintenance.update_rows(loaded, updates_df) == ChangeCount(
        expected=4, affected=2
    )
    assert_same_rows(loaded.ledger.read(), [CALLS[0] | {"note": None}, *CALLS[1:]])
    assert unchanged_partition_files < list_parquet_files(loaded.ledger.path)


@pytest.mark.parametrize(
    ("rows", "column", "error"),
    [
        ([("a", "x"), ("a", "y")], "note", ConstraintError),
        ([("a", None)], "site", ConstraintError),
        ([("a", "2024-01-01")], "date", SchemaError),
        ([("a", "x")], "unknown", SchemaError),
    ],
)
def test_update_rejects_schema_and_constraint_violations(
    spark, loaded, rows, column, error
):
    with pytest.raises(error):
        maintenance.update_rows(
            loaded, spark.createDataFrame(rows, f"uuid string, {column} string")
        )
    assert_same_rows(loaded.ledger.read(), CALLS)


def test_delete_can_remove_all_rows_from_partition(spark, loaded):
    keys_df = spark.createDataFrame(
        [("c",), ("c",), (None,), ("unknown",)], "uuid string"
    )
    assert collect_records(maintenance.delete_rows(loaded, keys_df)) == [
        {"uuid": "c", "date": days(-1), "entry": "Pc_c"}
    ]
    assert maintenance.delete_rows(loaded, keys_df).isEmpty()
    assert_same_rows(loaded.ledger.read(), CALLS[:2])
    assert loaded.ledger.read([days(-1)]).isEmpty()

    maintenance.delete_rows(loaded, make_df(spark, "calls", CALLS))
    assert loaded.ledger.read().isEmpty()


def test_merge_matches_applying_changes_sequentially_and_is_idempotent(
    store, odd, odd_inputs
):
    store.ledger.overwrite(odd_inputs["calls"])
    for _ in range(2):
        maintenance.merge_changes(store, odd_inputs["ledger_changes"])
        assert_same_rows(
            store.ledger.read(), apply_changes(odd["calls"], odd["ledger_changes"])
        )


def test_merge_resumes_after_crash_at_any_write(spark, tmp_path):
    changes = [
        make_change(1, "update", "d", note="before its row"),
        make_change(2, "insert", "d"),
        make_change(3, "delete", "c"),
        make_change(4, "insert", "c", date=DAY),
        make_change(5, "upsert", "a"),
        make_change(6, "delete", None),
        make_change(7, "insert", "e", pid=None),
    ]
    changes_df = make_df(spark, "ledger_changes", changes)
    for crash_point in count(1):
        store = Store(spark, str(tmp_path / str(crash_point)))
        store.ledger.overwrite(make_df(spark, "calls", CALLS))
        try:
            with stop_before_write(crash_point):
                maintenance.merge_changes(store, changes_df)
            break
        except SimulatedCrash:
            maintenance.merge_changes(store, changes_df)
        assert_same_rows(
            store.ledger.read(), [*CALLS[:2], make_call("c"), make_call("d")]
        )
        reasons = collect_by_key(
            store.quarantine("changes").read(), "change_id", "reason"
        )
        assert reasons == {5: "unknown_op", 6: "null_uuid", 7: "null_pid"}
    assert crash_point == 3


def test_compaction_preserves_rows_and_reduces_file_count(spark, loaded):
    loaded.ledger.append(make_df(spark, "calls", [make_call("d")]))
    maintenance.compact(loaded.ledger, [DAY])
    assert len(list_parquet_files(f"{loaded.ledger.path}/date={DAY}")) == 1
    assert_same_rows(loaded.ledger.read(), [*CALLS, make_call("d")])


def test_drop_column_removes_column_from_all_files(loaded):
    table = maintenance.drop_column(loaded.ledger, "note")
    assert table.read().columns == [
        name for name in schemas.LEDGER.names if name != "note"
    ]
    with pytest.raises(PySparkException):
        replace(table, schema=None).read().select("note")

    files_after_drop = list_parquet_files(table.path)
    maintenance.drop_column(table, "note")
    assert list_parquet_files(table.path) == files_after_drop
    with pytest.raises(SchemaError):
        maintenance.drop_column(table, "date")


def test_drop_column_supports_unpartitioned_table(spark, store):
    store.save("pairs", spark.createDataFrame([(1, 2)], "a int, b int"))
    assert collect_records(
        maintenance.drop_column(store.table("pairs"), "a").read()
    ) == [{"b": 2}]


def dictionary(spark, *columns):
    rows = (
        {"position": -n, "db_name": name, "dtype": dtype}
        for n, (name, dtype) in enumerate(reversed(columns))
    )
    return make_df(spark, "data_dictionary", rows)


def test_build_table_applies_declared_types_and_primary_key(spark, store):
    forms = [
        make_row("enrollments", pid="A", uuid="1", form='{"age.months": " 7 "}'),
        make_row("enrollments", pid="A", uuid="1", form='{"age.months": " 7 "}'),
        make_row("enrollments", pid="B", uuid="2"),
        make_row("enrollments", pid="B", uuid="3"),
        make_row("enrollments", pid="C", uuid="4"),
        make_row("enrollments", pid=None, uuid="4"),
        make_row("enrollments", pid="D", uuid=None, form='{"age.months": "seven"}'),
    ]
    dictionary_df = dictionary(spark, ("pid", "text"), ("age.months", "smallint"))

    profile_df = admissions.build_table(
        store, "forms", dictionary_df, make_df(spark, "enrollments", forms)
    )
    assert store.table("forms").read().dtypes == [
        ("pid", "string"),
        ("age.months", "smallint"),
    ]
    assert dict(store.table("forms").read().collect()) == {"A": 7, "D": None}
    assert collect_by_key(profile_df, "db_name", "n_filled", "n_unreadable") == {
        "pid": (2, 0),
        "age.months": (1, 1),
    }
    reasons = sorted(row.reason for row in store.quarantine("forms").read().collect())
    assert reasons == [
        "null_pid,shared_uuid",
        "shared_pid",
        "shared_pid",
        "shared_uuid",
    ]

    admissions.build_table(
        store, "forms", dictionary_df, make_df(spark, "enrollments", forms), key="uuid"
    )
    assert sorted(row.pid for row in store.table("forms").read().collect()) == [
        "A",
        "B",
        "B",
    ]


@pytest.mark.parametrize("columns", [[("a", "blob")], [("a", "text"), ("a", "date")]])
def test_build_table_rejects_invalid_data_dictionary(spark, store, columns):
    with pytest.raises(SchemaError):
        admissions.build_table(
            store, "forms", dictionary(spark, *columns), make_df(spark, "enrollments")
        )


@pytest.mark.parametrize("n_columns", [0, 1601])
def test_data_dictionary_supports_any_number_of_columns(spark, store, n_columns):
    dictionary_df = dictionary(spark, *((f"c{n}", "text") for n in range(n_columns)))
    forms_df = make_df(
        spark,
        "enrollments",
        [make_row("enrollments", pid="A", form='{"c1600": "last"}')],
    )
    profile_df = admissions.build_table(store, "forms", dictionary_df, forms_df)
    assert collect_by_key(profile_df, "db_name", "n_filled") == {
        f"c{n}": int(n == 1600) for n in range(n_columns)
    }
