"""Detects credentials with a single automaton for all rules, so adding rules does not add passes over the text.

The automaton scans each block of text once, in reverse, and marks every byte at which a match of any rule starts.
A second automaton then scans forward over only those matches to find where they end.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ringbook.llm.automaton import Automaton, compile_patterns
from ringbook.llm.spans import SPANS_SCHEMA, Span, spans_to_arrow
from ringbook.llm.tasks import annotate
from ringbook.llm.texts import to_utf8_buffer


@dataclass(frozen=True)
class Rule:
    """A detection rule for one kind of secret.

    A match is dropped if its capture ``group`` (by default the whole match) has fewer than ``shortest`` bytes.
    """

    kind: str
    pattern: str
    shortest: int = 1
    group: int = 0

    def confirms(self, match: bytes) -> bool:
        """Return whether a match meets the minimum length."""
        captured = (
            re.fullmatch(self.pattern.encode(), match)[self.group]
            if self.group
            else match
        )
        return len(captured or b"") >= self.shortest


GENERIC_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        shortest=8,
        group=2,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", shortest=16),
    Rule("hex", r"[0-9a-f]{32,}"),
)

# Documented formats of common credentials.
FORMAT_RULES = (
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----([A-Za-z0-9+/=\s]+-----END [A-Z ]+-----)?",
    ),
    Rule("web_token", r"eyJ[\w-]+\.eyJ[\w-]+\.[\w-]+", shortest=40),
    Rule("bearer", r"Bearer [\w.~+/=-]+", shortest=39),
    Rule("url_password", r"://[\w.%-]+:[\w.%!$*+=-]+@"),
    Rule("github_token", r"gh[oprsu]_[A-Za-z0-9]+", shortest=40),
    Rule("slack_token", r"xox[abprs]-[A-Za-z0-9-]+", shortest=20),
    Rule("stripe_key", r"[rs]k_(live|test)_[A-Za-z0-9]+", shortest=24),
    Rule("google_key", r"AIza[\w-]+", shortest=39),
)

RULES = GENERIC_RULES + FORMAT_RULES


@dataclass(frozen=True)
class Scanner:
    """A set of rules and the compiled automata that find the ``starts`` and ``ends`` of their matches."""

    rules: tuple[Rule, ...]
    starts: Automaton
    ends: Automaton

    def scan(self, texts: pa.Array) -> list[list[Span]]:
        """Return the spans of the secrets in each text."""
        data, offsets = to_utf8_buffer(texts)
        states = self.starts.run(data[::-1])[::-1]
        hits = np.flatnonzero(self.starts.accepts.any(axis=1)[states])
        continuation_bytes = np.flatnonzero(data & 0xC0 == 0x80)
        spans_by_row: list[list[Span]] = [[] for _ in range(len(texts))]
        for rule_index, rule in enumerate(self.rules):
            starts = hits[self.starts.accepts[states[hits], rule_index]]
            for row, start, end in self._matches(rule_index, data, offsets, starts):
                byte_offsets = np.array([offsets[row], start, end])
                row_start, start, end = (
                    byte_offsets - np.searchsorted(continuation_bytes, byte_offsets)
                ).tolist()
                spans_by_row[row].append(
                    (start - row_start, end - row_start, rule.kind)
                )
        return spans_by_row

    def _matches(
        self, rule_index: int, data: np.ndarray, offsets: np.ndarray, starts: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        index = 0
        while index < len(starts):
            start = starts[index]
            row = np.searchsorted(offsets, start, "right") - 1
            end = start + self.ends.longest_match(
                data[start : offsets[row + 1]].data, rule_index
            )
            if end > start and self.rules[rule_index].confirms(
                data[start:end].tobytes()
            ):
                yield row, start, end
            index = max(index + 1, np.searchsorted(starts, end))


@cache
def compile_rules(rules: tuple[Rule, ...] = RULES) -> Scanner:
    """Compile rules into a scanner, whose size depends only on the rules."""
    patterns = [rule.pattern for rule in rules]
    start_automaton = compile_patterns(patterns, anchored=False, backwards=True)
    return Scanner(rules, start_automaton, compile_patterns(patterns, anchored=True))


def find_secrets(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Add a ``secrets`` column with the spans that the rules match in the full ``text``, sorted by start, then rule order.

    Each rule yields non-overlapping, leftmost-longest matches. A match below the minimum length is dropped and
    scanning resumes after it. Matches from different rules may overlap.

    Each input row produces one output row, including duplicates. Null or empty text has no spans, and scan time is
    linear in text length. Other columns pass through unchanged, including nulls, except ``secrets``, which is
    overwritten.
    """
    scanner = compile_rules(tuple(rules))
    kinds = tuple(rule.kind for rule in rules)
    return annotate(
        docs,
        lambda texts: [spans_to_arrow(scanner.scan(texts), kinds)],
        f"secrets {SPANS_SCHEMA}",
    )
