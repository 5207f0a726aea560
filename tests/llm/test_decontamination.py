"""Tests for detecting verbatim and re-parameterised benchmark items in documents. All questions are synthetic."""

import re

import pytest

from ringbook.llm import queries
from ringbook.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.support import make_documents, sorted_tuples, random_text

QUESTION_TEMPLATE = "{0} walks {2} {4} to the market, where {1} gives {0} another {3} pears. How far did {0} walk to meet {1}?"
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format("Ada", "Ben", 3, 12, "miles")
BENCHMARK_ITEMS = [
    (1, ORIGINAL_QUESTION),
    (9, ORIGINAL_QUESTION),
    (2, "Which river flows through the old capital?"),
    (3, "the end"),
    (4, None),
]
BENCHMARK_ITEMS += [(None, "2, 3, 5, 7, 11, 13, 17, 19, 23: go on"), (5, "")]


@pytest.fixture(scope="module")
def benchmark(spark):
    return make_documents(spark, BENCHMARK_ITEMS, "item_id")


def test_detects_copies_with_consistent_slot_substitutions(spark, benchmark):
    expected = {
        ORIGINAL_QUESTION: (1, 0),
        ORIGINAL_QUESTION.upper().replace(" ", "!! "): (1, 0),
        QUESTION_TEMPLATE.format("ada", "ben", "4.5", "1,200", "km"): (1, 3),
        QUESTION_TEMPLATE.format("Mary Ann", "Zoë", "twenty-five", 7, "metres"): (1, 8),
        "Ada walks 4 km to the market, where Ben gives Ada another 2 pears. How far did Ada walk to meet Eve?": (
            1,
            4,
        ),
        "Al walks 4 km to the market, where Bo gives Cy another 2 pears. How far did Di walk to meet Eve?": (
            None,
            None,
        ),
        QUESTION_TEMPLATE.format("Sam", "Sam", 3, 12, "miles"): (None, None),
        "which river flows through the old capital": (2, 0),
        "which river flows through the old town": (None, None),
        "2, 3, 5, 7, 11, 13, 17, 19, 23: go on": (None, 0),
        "1, 2, 3, 4, 5, 6, 7, 8, 9: go on to the end": (None, None),
    }
    texts = list(expected)
    docs = make_documents(
        spark,
        (
            (n, f"{random_text(n, 20)}\n{text} {random_text(n + 50, 20)}")
            for n, text in enumerate(texts)
        ),
    )
    actual = find_contamination(docs, benchmark).collect()
    assert {
        texts[row.doc_id]: (row.item_id, row.n_changed) for row in actual
    } == expected
    assert all(
        row.contaminated == (row.n_changed is not None) == row.n_items for row in actual
    )


def test_detects_slot_heavy_items_using_longer_windows(spark):
    race_template = (
        "{0} ran {3} km in 20 minutes and {1} ran 5 km in 35 minutes. Is {2} faster?"
    )
    sort_template = (
        "Sort {0}, 4, 9, 1, 7, 3, 8, 2, 6, 5 and {0}, 2, 4, 6, 8, 10 by size"
    )
    items = [
        (1, race_template.format("Ada", "Ben", "Ada", 3)),
        (2, sort_template.format(11)),
    ]
    expected = {
        race_template.format("Ada", "Ben", "Ada", 3): (1, 0),
        race_template.format("Eve", "Tom", "Eve", 3): (1, 3),
        race_template.format("Eve", "Tom", "Eve", 8): (1, 4),
        race_template.format("Eve", "Tom", "Eve", 3).replace("faster", "slower"): (
            1,
            3,
        ),
        "Eve ran 3 km in 20 hours and Eve ran 5 miles in 35 days. Is Tom faster?": (
            None,
            None,
        ),
        sort_template.format(12): (2, 2),
        "Add 12, 4, 9, 1, 7, 3 and 1, 3, 5, 7, 9, 11 by hand": (None, None),
    }
    texts = list(expected)
    docs = make_documents(
        spark,
        (
            (n, f"{random_text(n, 20)}\n{text} {random_text(n + 50, 20)}")
            for n, text in enumerate(texts)
        ),
    )
    actual = find_contamination(docs, make_documents(spark, items, "item_id")).collect()
    assert {
        texts[row.doc_id]: (row.item_id, row.n_changed) for row in actual
    } == expected


@pytest.mark.usefixtures("no_broadcast")
def test_edge_case_rows_are_checked_independently_on_full_text(spark, benchmark):
    long_text = f"{random_text(0, 150_000)} {ORIGINAL_QUESTION}"
    clean_rows = [
        (1, None),
        (2, ""),
        (3, "Which river flows"),
        (3, "through the old capital?"),
        (None, "fine"),
        (None, "fine"),
    ]
    contaminated_rows = [(3, long_text), (3, long_text), (None, ORIGINAL_QUESTION)]
    docs = make_documents(spark, clean_rows + contaminated_rows)
    result_df = find_contamination(docs, benchmark).select("doc_id", "contaminated")
    assert sorted_tuples(result_df) == sorted_tuples(
        (row[0], row in contaminated_rows) for row in clean_rows + contaminated_rows
    )
    clean_df = drop_contaminated(docs, benchmark)
    assert clean_df.columns == docs.columns and sorted_tuples(
        clean_df.select("doc_id", "text")
    ) == sorted_tuples(clean_rows)


def test_template_shared_by_many_documents_and_items_is_evaluated_once(spark):
    """A pairwise join of these documents and items would produce about ten million matching windows."""
    templates = [
        f"{random_text(1, 5)} {{}} {random_text(2, 5)}",
        f"{random_text(3, 12)} {{}} {random_text(4, 12)}",
    ]
    items = [
        (n, f"{templates[n % 2].format(7)} item {random_text(n + 10, 30)}")
        for n in range(400)
    ]
    doc_rows = [
        (n, f"{random_text(n + 5000, n % 9)} {templates[n % 2].format(n)} text")
        for n in range(3000)
    ]
    result_df = find_contamination(
        make_documents(spark, doc_rows), make_documents(spark, items, "item_id")
    )
    expected = [
        (n, 200, 1, 25, int(n != 7)) if n % 2 else (n, 0, None, None, None)
        for n in range(3000)
    ]
    assert sorted_tuples(
        result_df.select("doc_id", "n_items", "item_id", "n_tokens", "n_changed")
    ) == sorted_tuples(expected)


def test_empty_benchmark_drops_no_documents(spark):
    assert (
        drop_contaminated(
            make_documents(spark, [(1, ORIGINAL_QUESTION)]),
            make_documents(spark, [], "item_id"),
        ).count()
        == 1
    )


def test_query_flags_sample_documents_containing_benchmark_items(spark, data_root):
    data_dir = str(data_root / "sf0.01")

    def read_normalized_texts(table_name):
        rows = queries.read_table(spark, data_dir, table_name).collect()
        return {row[0]: " ".join(re.findall(r"\w+", row.text.lower())) for row in rows}

    items = read_normalized_texts("benchmark").values()
    expected = {
        doc_id: any(item in text for item in items)
        for doc_id, text in read_normalized_texts("documents").items()
    }
    assert (
        dict(
            queries.benchmark_leaks(spark, data_dir)
            .select("doc_id", "contaminated")
            .collect()
        )
        == expected
    )
    assert any(expected.values())
