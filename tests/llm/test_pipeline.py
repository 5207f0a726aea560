"""End-to-end tests for the corpus pipeline on a small synthetic corpus that exercises all five stages."""

from tokenizers import Tokenizer

import corpus_pipeline
from ringbook.llm.bpe import tokenizer_path
from ringbook.llm.corpus import checkpoint_to_parquet
from ringbook.llm.queries import WORD_TOKENIZER
from tests.llm.support import make_documents, sorted_tuples, random_text

ALPHABETS = {"north": "aeiktnrs", "south": "oulmdbñ", "east": "аеиктнрс"}


def random_north_text(seed, n_words=80):
    return random_text(seed, n_words, ALPHABETS["north"])


def test_each_stage_processes_output_of_previous_stage(spark, tmp_path):
    clean_rows = [
        (n, random_text(n, 80, letters), lang)
        for n, (lang, letters) in enumerate([*ALPHABETS.items()] * 8)
    ]
    clean_rows += [
        (None, random_north_text(30), None),
        (0, random_north_text(31, 12_000), None),
    ]
    benchmark_item = random_north_text(40, 30)
    dropped_by_stage = {
        "language_id": [
            (50, None),
            (51, ""),
            (52, "1 2 3"),
            (
                53,
                " ".join(
                    random_text(53, 20, letters) for letters in ALPHABETS.values()
                ),
            ),
        ],
        "ngram_jaccard_join": [
            clean_rows[0],
            (60, clean_rows[0][1] + " kerita"),
            (None, clean_rows[1][1]),
        ],
        "benchmark_decontamination": [
            (70, f"{random_north_text(70)} {benchmark_item}")
        ],
    }
    pii_row = (80, f"{random_north_text(80)} kim@example.org")
    make_documents(spark, [(1, benchmark_item)], "item_id").write.parquet(
        str(tmp_path / "benchmark.parquet")
    )

    docs = make_documents(
        spark,
        [
            *clean_rows,
            pii_row,
            *(row for rows in dropped_by_stage.values() for row in rows),
        ],
    )
    docs = docs.selectExpr("*", "bigint(length(text)) AS n_chars")
    schema = docs.schema.simpleString()
    for stage_name, run_stage in corpus_pipeline.STAGES[:-1]:
        docs = checkpoint_to_parquet(run_stage(spark, docs, str(tmp_path)), stage_name)
        dropped_by_stage.pop(stage_name, None)
        pii_row = (
            (80, f"{random_north_text(80)} [EMAIL]") if stage_name == "pii" else pii_row
        )
        remaining_rows = [
            *clean_rows,
            pii_row,
            *(row for rows in dropped_by_stage.values() for row in rows),
        ]
        assert sorted_tuples(docs.select("doc_id", "text", "n_chars")) == sorted_tuples(
            (*row[:2], len(row[1])) for row in remaining_rows
        )
        assert docs.schema.simpleString() == schema

    tokenizer = Tokenizer.from_file(tokenizer_path(WORD_TOKENIZER))
    tokenized_df = corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path)).select(
        "doc_id", "decoded"
    )
    assert sorted_tuples(tokenized_df) == sorted_tuples(
        (row[0], " ".join(tokenizer.encode(row[1]).tokens)) for row in remaining_rows
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    make_documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    make_documents(spark, [], "item_id").write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
