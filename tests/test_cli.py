"""Tests for the command-line interface."""

from pathlib import Path

import pytest

from ringbook.cli import main
from ringbook.plans.catalog import get_named_queries
from ringbook.sources.store import STORE_MARKER_FILE
from tests.support import DAY, assert_same_rows, make_call, make_df

pytestmark = pytest.mark.usefixtures("spark")


def run(*args):
    return main([str(arg) for arg in args])


def test_list_prints_every_query_with_description(capsys):
    assert run("list") == 0
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(get_named_queries())
    assert all(line.endswith(".") for line in lines)


def test_builds_typed_table_and_drops_column(store, odd, odd_dir):
    assert (
        run(
            "forms",
            "admissions",
            "--data",
            odd_dir,
            "--store",
            store.root,
            "--key",
            "uuid",
        )
        == 0
    )
    assert run("drop-column", "admissions", "sex", "--store", store.root) == 0
    declared_columns = [
        entry["db_name"]
        for entry in sorted(odd["data_dictionary"], key=lambda entry: entry["position"])
    ]
    assert store.table("admissions").read().columns == [
        name for name in declared_columns if name != "sex"
    ]


def test_updates_queries_and_compacts_stored_table(spark, store, tmp_path):
    store.ledger.overwrite(make_df(spark, "calls", [make_call("a"), make_call("b")]))
    make_df(spark, "calls", [make_call("a", note="new")]).select(
        "uuid", "note"
    ).write.parquet(str(tmp_path / "notes"))
    assert (
        run(
            "change",
            "update",
            "ledger",
            "--store",
            store.root,
            "--rows",
            tmp_path / "notes",
        )
        == 0
    )
    assert (
        run(
            "sql",
            "--store",
            store.root,
            "--text",
            "SELECT * FROM ledger",
            "--out",
            tmp_path / "live",
        )
        == 0
    )
    assert run("compact", "ledger", "--store", store.root) == 0
    for folder in (str(tmp_path / "live"), store.ledger.path):
        assert_same_rows(
            spark.read.parquet(folder), [make_call("a", note="new"), make_call("b")]
        )


def test_aborted_job_reports_error_and_exits_nonzero(store, odd_dir, capsys):
    args = ("--data", odd_dir, "--store", store.root, "--date", DAY, "--origin", "+000")
    assert run("morning", *args, "--strict") == 1
    assert "not_null on" in capsys.readouterr().err
    assert [path.name for path in Path(store.root).glob("[!.]*")] == [STORE_MARKER_FILE]
    assert run("sql", "--data", odd_dir) == 1
    assert run("query", "run_counts", "--data", odd_dir, "--date", DAY) == 1
