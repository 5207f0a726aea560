"""Tests for pattern-based and model-based PII detection. All names, addresses and numbers are synthetic."""

import re
from random import Random

import pytest

from ringbook.llm import queries
from ringbook.llm.pii import (
    find_personal_data,
    fit_span_model,
    pattern_spans,
    redact_personal_data,
)
from ringbook.llm.pii_examples import ExampleGenerator
from tests.llm.support import make_documents, sorted_tuples, random_text


def by_plain_patterns(text):
    def extract_digits(match):
        return [int(digit) for digit in re.findall("[0-9]", match)]

    def passes_luhn(match):
        doubled = [
            2 * digit - 9 * (digit > 4) for digit in extract_digits(match)[-2::-2]
        ]
        return (
            12 <= len(extract_digits(match)) <= 19
            and sum(extract_digits(match)[::-2] + doubled) % 10 == 0
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        "card": (r"[0-9]([ -]?[0-9])+", passes_luhn),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match: 9 <= len(extract_digits(match)) <= 15,
        ),
    }
    return [
        (*m.span(), kind)
        for kind, (pattern, is_valid) in rules.items()
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]


@pytest.fixture(scope="module")
def sample(spark, data_root):
    return queries.read_table(spark, str(data_root / "sf0.01"), "documents")


@pytest.fixture(scope="module")
def model(sample):
    return fit_span_model(sample)


def test_optimized_patterns_match_reference_regexes():
    rng = Random(0)
    fragments = [
        "a",
        "b.c",
        "@",
        "_",
        ".",
        " ",
        "-",
        "+",
        "(",
        "é",
        "٣",
        "1.",
        "255.",
        "256",
        "0",
        "4111",
        "+1",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(8000)
    ] + ["4111 1111 1111 1111"]
    actual = list(map(pattern_spans, texts))
    assert actual == list(map(by_plain_patterns, texts))
    assert {kind for spans in actual for _, _, kind in spans} == {
        "email",
        "ip",
        "card",
        "phone",
    }


def test_model_detects_held_out_entities_in_random_text(model):
    generator = ExampleGenerator([random_text(1, 3000)])
    texts, true_spans = zip(*(generator.example() for _ in range(2000)))
    predicted, expected = (
        {(n, *span[:2]) for n, spans in enumerate(spans_per_text) for span in spans}
        for spans_per_text in (model.find(list(texts)), true_spans)
    )
    assert len(predicted & expected) > 0.95 * max(len(predicted), len(expected))


def test_context_determines_span_boundaries_and_entity_types(model):
    expected = {
        "the letter went to Dr. Okonkwo and was lost": [("Okonkwo", "person")],
        "we met Sarah Lindqvist at 12 Harbour Road today": [
            ("Sarah Lindqvist", "person"),
            ("12 Harbour Road", "address"),
        ],
        "a child born on 03/04/1999 and seen on 05/06/2001": [
            ("03/04/1999", "birth_date")
        ],
        "use 1234 5678 9012 3456 or 4111111111111111": [
            ("1234 5678 9012 3456", "account"),
            ("4111111111111111", "card"),
        ],
        "ask kim [at] example [dot] org or call 555-010-9999": [
            ("kim [at] example [dot] org", "mailbox"),
            ("555-010-9999", "telephone"),
        ],
        "the Open Harbour Report, version 2.1, cost $12.50 in 1999": [],
    }
    predictions = zip(expected, model.find(list(expected)))
    assert {
        text: [(text[start:end], kind) for start, end, kind in sorted(spans)]
        for text, spans in predictions
    } == expected


def test_detects_single_and_full_names_in_any_letter_case(model):
    expected = {
        "Name: JOHN SMITH": ["JOHN SMITH"],
        "my name is john smith": ["john smith"],
        "Regards, Sarah": ["Sarah"],
        "Regards,\nSarah": ["Sarah"],
        "Regards, Okonkwo": ["Okonkwo"],
        "it was signed by NGOZI OKONKWO today": ["NGOZI OKONKWO"],
        "we met MARIA LINDQVIST there": ["MARIA LINDQVIST"],
        "the name of the river": [],
        "please KEEP CLOSED at night": [],
    }
    predictions = zip(expected, model.find(list(expected)))
    assert {
        text: [(text[start:end], kind) for start, end, kind in spans]
        for text, spans in predictions
    } == {
        text: [(name, "person") for name in names] for text, names in expected.items()
    }


def test_query_reports_spans_only_for_documents_with_pii(spark, data_root, sample):
    texts = dict(sample.select("doc_id", "text").collect())
    for row in queries.personal_data(spark, str(data_root / "sf0.01")).collect():
        text = texts.pop(row.doc_id)
        kinds = (
            [kind for _, _, kind in by_plain_patterns(text)]
            if re.search("[0-9@]", text)
            else []
        )
        assert row[1:5] == tuple(map(kinds.count, ("email", "ip", "card", "phone")))
        assert row.spans.count(":") == 2 * (
            len(kinds) - row.n_card + len(re.findall(r"\b[0-9]{16}\b", text))
        )
    assert not texts


def test_edge_case_rows_are_fully_scanned_and_redacted(spark, model):
    filler = f"{'a' * 400_000}@ {'9' * 200_000} {'7, ' * 5000}and "
    rows = [
        (1, None),
        (2, ""),
        (None, "é😀 1.2.3.4@example.org"),
        *[(3, filler + "kim@example.org")] * 2,
    ]
    docs = make_documents(spark, rows)
    actual = find_personal_data(docs, model).select("doc_id", "personal_data").collect()
    expected = {
        None: [(3, 22, "email"), (3, 10, "ip")],
        3: [(len(filler), len(filler) + 15, "email")],
    }
    assert sorted_tuples(
        (doc_id, list(map(tuple, spans))) for doc_id, spans in actual
    ) == sorted_tuples((doc_id, expected.get(doc_id, [])) for doc_id, _ in rows)

    redacted_df = redact_personal_data(docs, model)
    assert redacted_df.columns == docs.columns
    assert sorted_tuples(redacted_df.select("doc_id", "text")) == [
        *rows[:2],
        *[(3, filler + "[EMAIL]")] * 2,
        (None, "é😀 [EMAIL]"),
    ]
