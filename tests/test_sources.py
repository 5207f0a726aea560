"""Tests for SQL statements, the recordings directory and the case database."""

import uuid

import pytest
from pyspark.sql.functions import lit
from ringbook.errors import RingbookError, StatementError
from ringbook.jobs import maintenance
from ringbook.sources import recordings
from ringbook.sources.sql import get_table_readers, run_statement
from tests.support import make_call, make_change, days, make_df, collect_by_key


def test_sql_file_takes_precedence_over_inline_sql(spark, tmp_path):
    tables = {"numbers": lambda: spark.range(5)}
    sql_file = tmp_path / "statement.sql"
    sql_file.write_text("SELECT max(id) FROM numbers WHERE id < :bound\n\n")
    sql_text = "SELECT count(*) FROM numbers"
    assert run_statement(spark, tables, sql_file, sql_text, {"bound": 3}).collect() == [
        (2,)
    ]
    assert run_statement(spark, tables, text=sql_text).collect() == [(5,)]
    with pytest.raises(StatementError):
        run_statement(spark, tables)


def test_statement_reads_current_state_of_stored_tables(spark, store, odd_inputs):
    def run_sql(sql_text):
        return run_statement(
            spark, get_table_readers(odd_inputs, store), text=sql_text
        ).collect()

    store.ledger.overwrite(make_df(spark, "calls", [make_call("a"), make_call("b")]))
    assert run_sql("SELECT count(*) FROM ledger JOIN runs USING (date)") == [(2,)]
    maintenance.merge_changes(
        store,
        make_df(
            spark,
            "ledger_changes",
            [make_change(1, "delete", "a"), make_change(2, "drop", "b")],
        ),
    )
    assert run_sql(
        "SELECT uuid, reason FROM Ledger LEFT JOIN quarantine_changes USING (uuid)"
    ) == [("b", "unknown_op")]
    with pytest.raises(
        StatementError, match="no table `ledgers`, only .* change_journal"
    ):
        run_sql("SELECT * FROM ledgers")


def test_catalogue_includes_empty_files_and_names_with_special_characters(
    store, tmp_path
):
    audio_dir = tmp_path / "audio"
    (audio_dir / "drafts.wav").mkdir(parents=True)
    file_sizes = {
        "own_hausa_kuri_wk1.wav": 0,
        "tone+50% (2).wav": 3,
        "_10:30.wav": 1,
        "a.WAV": 1,
        "a.wav.bak": 1,
    }
    for name, size in file_sizes.items():
        (audio_dir / name).write_bytes(bytes(size))
    assert collect_by_key(
        recordings.store_catalogue(store, str(audio_dir)),
        "audio_key",
        "size_bytes",
        "playable",
    ) == {
        "own_hausa_kuri_wk1": (0, True),
        "tone+50% (2)": (3, False),
        "_10:30": (1, False),
    }


def test_list_files_raises_on_missing_directory(spark, tmp_path):
    with pytest.raises(RingbookError):
        recordings.list_files(spark, str(tmp_path / "mistyped"))


def make_changes_df(spark, op, calls):
    return make_df(spark, "calls", calls).withColumn("op", lit(op))
