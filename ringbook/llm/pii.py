"""Detect personal data (PII) with a semi-Markov conditional random field (Sarawagi and Cohen, 2004).

A candidate is any span of up to ``MAX_ENTITY_TOKENS`` tokens within a line that contains a digit, an email marker or a
name-like word. Name-like words are known given names (case-insensitive), words directly after a cue such as "name is"
or "Regards,", and capitalised or upper-case words following another such word, a title or an initial. Span-level
features score each candidate for each entity kind, and Viterbi decoding selects the highest-scoring boundaries and
kinds. Four regex patterns run alongside the model, so their matches are never missed.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from ringbook.llm.arrays import SpanHasher, hash_columns, lengths_to_offsets
from ringbook.llm.corpus import sample_training_passages
from ringbook.llm.crf import (
    AdaGrad,
    viterbi_decode_segments,
    feature_scores,
    segment_marginals,
)
from ringbook.llm.pii_examples import KINDS, WORD_LISTS, ExampleGenerator
from ringbook.llm.spans import SPANS_SCHEMA, Span, redact, spans_to_arrow
from ringbook.llm.tasks import annotate
from ringbook.llm.texts import (
    DIGIT,
    LOWER,
    SPACE,
    SYMBOL,
    UPPER,
    Characters,
    lookup_hashes,
    to_python_strings,
    hash_words,
)

MAX_ENTITY_TOKENS = 12

_FEATURE_BITS = 18
_TRAINING_STEPS, _EXAMPLES_PER_STEP = 150, 40

# Score candidates in batches of this many start positions to bound memory use on number-heavy texts.
_START_POSITIONS_PER_BATCH = 8192


def _extract_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _is_ip(match: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in match.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card(match: str) -> bool:
    digits = _extract_digits(match)
    luhn_terms = (
        sum(divmod(int(digit) << position % 2, 10))
        for position, digit in enumerate(reversed(digits))
    )
    return 12 <= len(digits) <= 19 and sum(luhn_terms) % 10 == 0


# Regex and match validator for each kind. The email regex also consumes words without a domain, and the IP regex only
# matches at the start of a number; otherwise a long word or number would be rescanned from every character.
_PATTERNS = {
    "email": (
        re.compile(r"[A-Za-z0-9._%+-]++(?:@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+)?"),
        lambda match: "@" in match,
    ),
    "ip": (re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"), _is_ip),
    "card": (re.compile(r"[0-9](?:[ -]?[0-9])+"), _is_card),
    "phone": (
        re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda match: 9 <= len(_extract_digits(match)) <= 15,
    ),
}

PATTERN_KINDS = tuple(_PATTERNS)


def pattern_spans(text: str) -> list[Span]:
    """Return each pattern's leftmost non-overlapping matches, excluding those that fail validation."""
    return [
        (*match.span(), kind)
        for kind, (pattern, is_valid) in _PATTERNS.items()
        if kind != "email" or "@" in text
        for match in pattern.finditer(text)
        if is_valid(match[0])
    ]


@cache
def _build_lexicon() -> tuple[np.ndarray, np.ndarray]:
    """Return the lexicon word hashes and each word's list id, with a trailing -1 for out-of-vocabulary words."""
    word_lists = [*WORD_LISTS.values(), ["@", "dot"], ["+", "("], ["\n"], ["."]]
    list_ids = [list_id for list_id, words in enumerate(word_lists) for _ in words]
    return hash_words(word for words in word_lists for word in words), np.array(
        [*list_ids, -1], np.int8
    )


_TITLE, _GIVEN, _NAME_CUE = map(list(WORD_LISTS).index, ("title", "given", "name_cue"))
_MAIL_SIGN, _OPENER, _LINE_BREAK, _FULL_STOP = range(
    len(WORD_LISTS), len(WORD_LISTS) + 4
)


class _Tokens:
    """A batch of texts tokenized into alphanumeric runs, single symbols and line breaks."""

    def __init__(self, texts: list[str]) -> None:
        characters = Characters(texts)
        char_kinds = characters.kinds
        self.offsets = characters.offsets
        is_alnum = char_kinds >= DIGIT
        is_standalone = (char_kinds == SYMBOL) | (characters.folded == ord("\n"))
        self.starts = np.flatnonzero(is_standalone | is_alnum & ~np.roll(is_alnum, 1))
        self.ends = (
            np.flatnonzero(is_standalone | is_alnum & ~np.roll(is_alnum, -1)) + 1
        )
        self.rows = characters.text_at(self.starts)
        self.words = characters.hasher.spans(self.starts, self.ends)
        hashes, list_ids = _build_lexicon()
        self.lists = list_ids[lookup_hashes(self.words, hashes)]
        digit_token_indices = (
            np.searchsorted(self.starts, np.flatnonzero(char_kinds == DIGIT), "right")
            - 1
        )
        self.digits = np.bincount(digit_token_indices, minlength=len(self.starts))
        self.heads, self.tails = char_kinds[self.starts], char_kinds[self.ends - 1]
        self.spaced = (char_kinds[self.starts - 1] == SPACE) | (
            self.lists == _LINE_BREAK
        )

    def triggers(self) -> np.ndarray:
        """Return a boolean mask of trigger tokens. Every entity must contain at least one."""
        is_single_char = self.ends - self.starts == 1
        is_capitalised = (self.heads == UPPER) & (
            (self.tails == LOWER) | (self.tails == UPPER) & ~is_single_char
        )
        is_title_or_initial = (self.heads == UPPER) & (
            (self.lists == _TITLE) | is_single_char
        )
        follows_name_part = np.roll(is_capitalised, 1) | np.roll(
            is_title_or_initial, 2
        ) & np.roll(self.lists == _FULL_STOP, 1)
        is_cue = self.lists == _NAME_CUE
        follows_cue = np.roll(is_cue, 1) | np.roll(is_cue, 2) & np.roll(
            self.lists != _LINE_BREAK, 1
        )
        is_name_like = (
            (self.lists == _GIVEN)
            | is_capitalised & follows_name_part
            | follows_cue & (self.heads >= DIGIT)
        )
        return (self.digits > 0) | (self.lists == _MAIL_SIGN) | is_name_like


class _Candidates:
    """Candidate span generation and feature extraction for a batch of tokens."""

    def __init__(self, tokens: _Tokens) -> None:
        is_trigger = tokens.triggers()
        window_offsets = np.arange(-MAX_ENTITY_TOKENS - 1, MAX_ENTITY_TOKENS + 2)
        is_near = np.zeros(len(is_trigger), bool)
        for triggers in np.array_split(
            np.flatnonzero(is_trigger),
            is_trigger.sum() // _START_POSITIONS_PER_BATCH + 1,
        ):
            is_near[(triggers[:, None] + window_offsets) % len(is_near)] = True
        # From here on, indices refer to the subset of tokens near a trigger, which is small in typical prose.
        self.near = near = np.flatnonzero(is_near)
        self._words = hash_columns(tokens.words[near])
        self._lists = tokens.lists[near]
        digit_counts = tokens.digits[near]
        self._is_word = tokens.heads[near] >= DIGIT
        word_shapes = hash_columns(
            tokens.heads[near], tokens.tails[near], self._lists, digit_counts > 0
        )
        self._looks = np.where(self._is_word, word_shapes, self._words)
        self._sized = hash_columns(self._looks, digit_counts)
        self._outline = np.where(self._is_word, 1, self._words)
        self._spaced = tokens.spaced[near]
        per_token_counts = {
            "triggers": is_trigger[near],
            "lines": self._lists == _LINE_BREAK,
            "digits": digit_counts,
        }
        self._sums = {
            name: lengths_to_offsets(values)
            for name, values in per_token_counts.items()
        }
        self._hashers = [
            SpanHasher(values)
            for values in (
                self._outline,
                self._looks,
                self._sized,
                hash_columns(self._spaced),
            )
        ]

    def batches(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the start and exclusive end token indices of all candidates, in batches."""
        start_positions = np.flatnonzero(self._is_word | (self._lists == _OPENER))
        for offset in range(0, len(start_positions), _START_POSITIONS_PER_BATCH):
            starts = np.repeat(
                start_positions[offset : offset + _START_POSITIONS_PER_BATCH],
                MAX_ENTITY_TOKENS,
            )
            ends = starts + np.arange(len(starts)) % MAX_ENTITY_TOKENS + 1
            starts = starts[ends <= len(self.near)]
            ends = ends[ends <= len(self.near)]
            is_valid = (self._count("triggers", starts, ends) > 0) & (
                self._count("lines", starts, ends) == 0
            )
            is_valid &= self._is_word[ends - 1]
            yield starts[is_valid], ends[is_valid]

    def features(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return hashed weight-row indices with shape (templates, candidates). No feature crosses a line break."""
        words = self._words
        word_shapes = self._looks
        has_space_before = self._spaced
        last_tokens = ends - 1
        spacing = self._hashers[-1].spans(starts + 1, ends)
        coarse_shape, shape, sized_shape = (
            hash_columns(hasher.spans(starts, ends), spacing)
            for hasher in self._hashers[:-1]
        )
        n_digits = self._count("digits", starts, ends)
        prev1, next1 = starts - 1, ends % len(words)
        prev2 = np.where(self._lists[prev1] == _LINE_BREAK, prev1, prev1 - 1)
        next2 = np.where(self._lists[next1] == _LINE_BREAK, next1, next1 + 1) % len(
            words
        )
        cue = np.where(self._is_word[prev1], prev1, prev2)
        templates = [
            (np.zeros_like(starts),),
            (coarse_shape,),
            (shape,),
            (sized_shape,),
            (n_digits,),
            (n_digits, coarse_shape),
            (word_shapes[starts], word_shapes[last_tokens]),
            (self._sized[starts],),
            (self._sized[last_tokens],),
            (coarse_shape, words[last_tokens]),
            (coarse_shape, words[np.maximum(last_tokens - 1, starts)]),
            (words[cue],),
            (words[prev2], words[prev1]),
            (word_shapes[cue], word_shapes[starts]),
            (word_shapes[prev1], has_space_before[starts], word_shapes[starts]),
            (
                word_shapes[prev2],
                has_space_before[prev1],
                word_shapes[prev1],
                has_space_before[starts],
            ),
            (word_shapes[last_tokens], has_space_before[next1], word_shapes[next1]),
            (
                has_space_before[next1],
                word_shapes[next1],
                has_space_before[next2],
                word_shapes[next2],
            ),
        ]
        feature_ids = [
            hash_columns(template_id, *values) >> 64 - _FEATURE_BITS
            for template_id, values in enumerate(templates)
        ]
        return np.array(feature_ids).view(np.int64)

    def _count(self, name: str, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return self._sums[name][ends] - self._sums[name][starts]


@dataclass(frozen=True)
class SpanModel:
    """A fitted CRF (8 MB): ``weights[feature, kind]``, plus ``transitions[kind, kind]`` for adjacent entities."""

    weights: np.ndarray
    transitions: np.ndarray

    def find(self, texts: list[str]) -> list[list[Span]]:
        """Return each text's regex matches, plus the Viterbi-decoded entities not contained in any match."""
        tokens = _Tokens(texts)
        spans_by_row: list[list[Span]] = [[] for _ in texts]
        match_ends = np.zeros(len(tokens.starts), np.int64)
        for row in np.unique(
            tokens.rows[(tokens.digits > 0) | (tokens.lists == _MAIL_SIGN)]
        ):
            spans_by_row[row] = pattern_spans(texts[row])
            for start, end, _ in spans_by_row[row]:
                token_index = np.searchsorted(
                    tokens.starts, tokens.offsets[row] + start
                )
                match_ends[token_index] = max(
                    match_ends[token_index], tokens.offsets[row] + end
                )
        np.maximum.accumulate(match_ends, out=match_ends)
        for first_token, end, kind in viterbi_decode_segments(
            list(self._contenders(_Candidates(tokens))), self.transitions
        ):
            if tokens.ends[end - 1] > match_ends[first_token]:
                row = tokens.rows[first_token]
                text_offset = tokens.offsets[row]
                spans_by_row[row].append(
                    (
                        int(tokens.starts[first_token] - text_offset),
                        int(tokens.ends[end - 1] - text_offset),
                        KINDS[kind],
                    )
                )
        return spans_by_row

    def _contenders(
        self, candidates: _Candidates
    ) -> Iterator[tuple[int, int, int, float]]:
        """Yield scored candidates, pruning those that cannot outscore "no entity" even with the best transitions."""
        min_score = -2 * max(self.transitions.max(), 0)
        for starts, ends in candidates.batches():
            scores = feature_scores(self.weights, candidates.features(starts, ends))
            selected, kinds = np.nonzero(scores > min_score)
            starts = candidates.near[starts[selected]]
            ends = candidates.near[ends[selected] - 1] + 1
            yield from zip(
                starts.tolist(),
                ends.tolist(),
                kinds.tolist(),
                scores[selected, kinds].tolist(),
            )


def fit_span_model(
    docs_df: DataFrame, sample_rows: int = 500, passage_length: int = 400
) -> SpanModel:
    """Train on synthetic entities and hard negatives inserted among words from a bounded sample of ``text``.

    The sample holds up to ``sample_rows`` distinct texts, each limited to ``passage_length`` characters, and may be
    empty. Training is deterministic and independent of row order.
    """
    generator = ExampleGenerator(
        [
            row.passage
            for row in sample_training_passages(
                docs_df, lit(""), sample_rows, passage_length
            )
        ]
    )
    model = SpanModel(
        np.zeros((1 << _FEATURE_BITS, len(KINDS)), np.float32),
        np.zeros((len(KINDS), len(KINDS))),
    )
    weight_optimiser = AdaGrad(model.weights, rate=0.4)
    transition_optimiser = AdaGrad(model.transitions, rate=0.05)
    for _ in range(_TRAINING_STEPS):
        texts, gold_spans = zip(
            *(generator.example() for _ in range(_EXAMPLES_PER_STEP))
        )
        tokens = _Tokens(list(texts))
        candidates = _Candidates(tokens)
        first_tokens, ends = next(candidates.batches())
        features = candidates.features(first_tokens, ends)
        first_tokens = candidates.near[first_tokens]
        last_tokens = candidates.near[ends - 1]
        rows = tokens.rows[first_tokens]
        lattice_indices = (
            first_tokens - np.searchsorted(tokens.rows, rows),
            last_tokens - first_tokens,
            rows,
        )
        potentials = np.zeros(
            (np.bincount(tokens.rows).max(), MAX_ENTITY_TOKENS, len(texts), len(KINDS))
        )
        potentials[lattice_indices] = np.exp(
            feature_scores(model.weights, features), dtype=float
        )
        marginals, expected_transitions = segment_marginals(
            potentials, np.exp(model.transitions)
        )

        errors = -marginals[lattice_indices]
        starts = tokens.starts[first_tokens]
        ends = tokens.ends[last_tokens]
        for text_offset, entities in zip(tokens.offsets, gold_spans):
            for start, end, kind in entities:
                errors[
                    (starts == text_offset + start) & (ends == text_offset + end),
                    KINDS.index(kind),
                ] += 1
        needs_update = np.abs(errors).max(axis=1) > 1e-4
        weight_optimiser.step_features(features[:, needs_update], errors[needs_update])
        transition_optimiser.step(-expected_transitions)
    return model


def find_personal_data(docs_df: DataFrame, model: SpanModel) -> DataFrame:
    """Add a ``personal_data`` column with the PII spans in each ``text``, sorted by start offset.

    The kinds email, ip, card and phone come from the regex patterns and may overlap. The model adds person, address,
    birth_date, account, id_number, telephone, mailbox and host. Spans with the same start are sorted in that order.

    Each input row, including duplicates, produces one output row that depends only on its own text, which is scanned in
    full. A null or empty text has no spans. Other columns pass through unchanged, including nulls, except that an
    existing ``personal_data`` column is replaced.
    """
    broadcast_model = docs_df.sparkSession.sparkContext.broadcast(model)

    def detect_batch(texts: pa.Array) -> list[pa.Array]:
        return [
            spans_to_arrow(
                broadcast_model.value.find(to_python_strings(texts)),
                PATTERN_KINDS + KINDS,
            )
        ]

    return annotate(docs_df, detect_batch, f"personal_data {SPANS_SCHEMA}")


def redact_personal_data(docs_df: DataFrame, model: SpanModel) -> DataFrame:
    """Replace each span that ``find_personal_data`` detects in ``text`` with ``[KIND]``. A null text stays null."""
    broadcast_model = docs_df.sparkSession.sparkContext.broadcast(model)

    def redact_batch(texts: pa.Array) -> list[pa.Array]:
        strings = to_python_strings(texts)
        is_null = texts.is_null().to_numpy(zero_copy_only=False)
        return [
            pa.array(
                list(map(redact, strings, broadcast_model.value.find(strings))),
                pa.string(),
                is_null,
            )
        ]

    return annotate(docs_df, redact_batch, "text string")
