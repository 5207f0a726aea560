"""Tests for language identification on held-out documents and code-switched texts in synthetic languages."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from ringbook.llm import queries
from ringbook.llm.language import (
    fit_language_model,
    identify_languages,
    filter_by_language_score,
)
from tests.llm.support import make_documents, sorted_tuples, random_text

ALPHABETS = {"north": "aeiktnrs", "south": "aeiolmndñ", "east": "аеиктнрс"}
TRAINING_ROWS = [
    (n, random_text(n, 100, letters), lang)
    for lang, letters in ALPHABETS.items()
    for n in range(10)
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(
        make_documents(
            spark,
            [*TRAINING_ROWS, (1, None, "lost"), (2, "1 2", "lost"), (3, "word", None)],
        )
    )


def test_splits_code_switched_text_into_language_spans(spark, model):
    parts = [
        random_text(50, 30, ALPHABETS["north"]),
        random_text(51, 10, ALPHABETS["east"]),
        random_text(52, 60, ALPHABETS["south"]),
    ]
    text = ", ".join(parts)
    prediction = identify_languages(make_documents(spark, [(1, text)]), model).first()
    assert [
        (text[span.start : span.end], span.lang) for span in prediction.lang_spans
    ] == [*zip(parts, ["north", "east", "south"])]
    assert (prediction.lang_pred, prediction.score) == (
        "south",
        pytest.approx(0.6, abs=0.01),
    )


def test_ambiguous_word_is_labelled_from_context(model):
    assert (
        np.diag(model.transitions)[:-1] > model.transitions[:-1, :-1].min(axis=1) + 1
    ).all()
    for lang in ("north", "south"):
        context = random_text(60, 5, ALPHABETS[lang])
        assert [
            span["lang"]
            for span in model.predict([f"{context} ane {context}"])[2][0].as_py()
        ] == [lang]


def test_edge_case_rows_are_classified_independently(spark, model):
    long_text = (
        random_text(70, 1000, ALPHABETS["north"])
        + " "
        + random_text(71, 150_000, ALPHABETS["east"])
    )
    rows = [
        (1, None, "north"),
        (2, ""),
        (3, "12 %\u0301"),
        (None, long_text[-100:], "north"),
        (4, long_text),
        (4, long_text),
        (5, "к" * 600_000),
    ]
    docs = make_documents(spark, rows)
    result_df = identify_languages(docs, model).select(
        "doc_id", "lang_pred", F.round("score", 1)
    )
    assert sorted_tuples(result_df) == sorted_tuples(
        (doc_id, "und", 0.0) if doc_id in (1, 2, 3) else (doc_id, "east", 1.0)
        for doc_id, *_ in rows
    )
    assert sorted_tuples(filter_by_language_score(docs, model)) == sorted_tuples(
        docs.filter("doc_id IS NULL OR doc_id > 3")
    )


def test_model_is_invariant_to_row_order_and_duplicates(spark, model):
    refitted_model = fit_language_model(
        make_documents(spark, TRAINING_ROWS[::-1] + TRAINING_ROWS[:1] * 20)
    )
    assert refitted_model.languages == model.languages == ("east", "north", "south")
    assert (refitted_model.weights == model.weights).all()


def test_model_without_training_labels_predicts_undetermined(spark):
    empty_model = fit_language_model(make_documents(spark, []))
    assert (
        identify_languages(make_documents(spark, [(1, "word")]), empty_model)
        .first()
        .lang_pred
        == "und"
    )
    assert identify_languages(make_documents(spark, []), empty_model).isEmpty()


def test_accuracy_on_held_out_documents(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    result_df = queries.languages(spark, data_dir).join(
        queries.read_table(spark, data_dir, "documents"), "doc_id"
    )
    is_correct = [
        row.lang == row.lang_pred
        for row in result_df.filter("held_out AND score BETWEEN 0 AND 1").collect()
    ]
    assert len(is_correct) > 200 and np.mean(is_correct) > 0.99
