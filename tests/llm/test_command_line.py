"""Tests for the corpus query CLI."""

import pytest

from ringbook.llm.__main__ import QUERIES, main
from tests.llm.support import make_documents, sorted_tuples


def test_help_lists_all_queries(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert {query.__name__ for query in QUERIES} <= set(capsys.readouterr().out.split())


def test_writes_result_as_parquet(spark, tmp_path):
    # The password is a dummy value.
    make_documents(spark, [(1, "password=notreal123"), (2, None)]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert (
        main(["secrets", "--data", str(tmp_path), "--out", str(tmp_path / "found")])
        == 0
    )
    assert sorted_tuples(
        spark.read.parquet(str(tmp_path / "found")).select("doc_id", "spans")
    ) == [(1, "assign:0:19"), (2, "")]


def test_error_prints_message_and_returns_exit_code_one(
    spark, tmp_path, monkeypatch, capsys
):
    monkeypatch.delenv("TOKENIZER_DIR", raising=False)
    make_documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert (
        main(
            [
                "token_round_trip",
                "--data",
                str(tmp_path),
                "--out",
                str(tmp_path / "found"),
            ]
        )
        == 1
    )
    assert "TOKENIZER_DIR" in capsys.readouterr().err
