"""Tests for the multi-pattern DFA and the secret scanner. All credentials are dummy values."""

import re
from hashlib import sha256
from itertools import product
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from ringbook.errors import RingbookError
from ringbook.llm import queries
from ringbook.llm.automaton import compile_patterns
from ringbook.llm.secret_scan import RULES, compile_rules, find_secrets
from tests.llm.support import make_documents, sorted_tuples, random_text


def find_secrets_with_regex(text):
    spans = (
        (*match.span(), rule.kind)
        for rule in RULES
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.group]) >= rule.shortest
    )
    return sorted(spans, key=lambda span: span[0])


def test_automaton_agrees_with_re_fullmatch_for_each_pattern():
    patterns = ["(a|b)*abb", "a{2,3}c?", "(?i)[^A]+(bC)*", "(ab|a)(bc|c)+"]
    automaton = compile_patterns(patterns, anchored=True)
    for text in (
        "".join(letters)
        for length in range(1, 6)
        for letters in product("abc", repeat=length)
    ):
        actual = [
            automaton.longest_match(memoryview(text.encode()), n) == len(text)
            for n in range(len(patterns))
        ]
        assert actual == [
            bool(re.fullmatch(pattern, text)) for pattern in patterns
        ], text


def test_automaton_is_minimal():
    assert (
        len(
            compile_patterns(["(a|b)*abb|(b|a)*a(bb|b{2})"], anchored=False).transitions
        )
        == 4
    )


def test_vectorized_run_is_correct_when_state_depends_on_entire_prefix():
    automaton = compile_patterns(["(aaa)+"], anchored=True)
    accepted = automaton.accepts[automaton.run(np.full(1000, ord("a"), np.uint8)), 0]
    assert np.flatnonzero(accepted).tolist() == list(range(2, 1000, 3))


@pytest.mark.parametrize("pattern", ["a*", r"(a)\1", "a(?=b)", "^a"])
def test_rejects_unsupported_patterns(pattern):
    with pytest.raises(RingbookError):
        compile_patterns([pattern], anchored=False)


def test_single_pass_scan_matches_per_rule_regex_search():
    fragments = [
        "token",
        "PassWord",
        "api_key",
        "apiKey",
        "ſecret",
        "=",
        ": ",
        '"',
        "'",
        " ",
        "\n",
        "é😀",
        "AKIA",
        "ABCDEF012",
    ]
    fragments += ["0123456789abcdef"] * 3 + [
        "xyz",
        "ghp_",
        "://u:p@",
        "eyJa.eyJb.",
        "Bearer ",
        "-----BEGIN PRIVATE KEY-----",
    ]
    rng = Random(0)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(3000)]
    actual = compile_rules().scan(pa.array(texts))
    assert list(map(sorted, actual)) == [
        sorted(find_secrets_with_regex(text)) for text in texts
    ]
    assert len({kind for spans in actual for _, _, kind in spans}) >= 8


def test_finds_secret_spans_in_edge_case_rows(spark):
    long_text = f"{random_text(0, 200_000)} secret={'f' * 5000}"
    rows = [
        (1, None),
        (2, ""),
        (None, "é token='abcdefgh'"),
        (3, "token=secret: abcdefgh"),
        (4, long_text),
        (4, long_text),
    ]
    rows += [
        (5, "a" * 31),
        (6, "a" * 31),
        (7, "AKIA" + "A" * 11),
        (8, "AKIA" + "A" * 12),
    ]
    trailing_spans = [
        (len(long_text) - 5007, len(long_text), "assign"),
        (len(long_text) - 5000, len(long_text), "hex"),
    ]
    expected = {None: [(2, 17, "assign")], 4: trailing_spans, 8: [(0, 16, "access")]}
    actual = (
        find_secrets(make_documents(spark, rows))
        .select("doc_id", "secrets", "spans")
        .collect()
    )
    assert sorted_tuples(
        (doc_id, list(map(tuple, spans)), passthrough)
        for doc_id, spans, passthrough in actual
    ) == sorted_tuples(
        (doc_id, expected.get(doc_id, []), "theirs") for doc_id, _ in rows
    )
    assert find_secrets(make_documents(spark, [])).isEmpty()


def test_query_reports_counts_and_digest_for_generic_secret_types(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    texts = dict(
        queries.read_table(spark, data_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    actual = (
        queries.secrets(spark, data_dir).filter("spans <> '' OR doc_id < 100").collect()
    )
    for row in actual:
        expected_spans = ",".join(
            f"{kind}:{start}:{end}"
            for start, end, kind in find_secrets_with_regex(texts[row.doc_id])
        )
        counts = map(expected_spans.count, ("assign", "access", "hex"))
        assert row[1:] == (
            *counts,
            sha256(expected_spans.encode()).hexdigest(),
            expected_spans,
        )
    assert any(row.n_hex for row in actual)
