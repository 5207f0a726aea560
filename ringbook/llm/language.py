"""Word-level language identification with a linear-chain conditional random field (CRF).

Each word is scored on its character n-grams, affixes and lexicon membership. Learned transition weights favour the
same label for adjacent words unless the features indicate a language switch. Documents have only one label each, so
the model is trained on synthetic code-switched sequences built by concatenating spans of their words.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from ringbook.llm.arrays import (
    expand_ranges,
    find_groups,
    hash_columns,
    lengths_to_offsets,
    find_true_runs,
)
from ringbook.llm.corpus import sample_training_passages
from ringbook.llm.crf import AdaGrad, chain_marginals, feature_scores
from ringbook.llm.tasks import annotate
from ringbook.llm.texts import LOWER, MARK, Characters, lookup_hashes, to_python_strings

UNDETERMINED = "und"

_FEATURE_BITS = 17
_LEXICON_WORDS = 500

# Word spans sampled per training step, maximum words per span, and the probability that a span ends a sequence.
_RUNS_PER_STEP = 160
_LONGEST_RUN = 24
_END_SHARE = 0.3
_TRAINING_STEPS = 120

_PREDICTION_SCHEMA = "lang_pred string, score double, lang_spans array<struct<start: int, end: int, lang: string>>"


class _Words:
    """A batch of texts tokenized into words, where a word is a run of consecutive letters."""

    def __init__(self, texts: list[str]) -> None:
        self.characters = Characters(texts)
        in_word = self.characters.kinds >= LOWER
        in_word[1:] |= in_word[:-1] & (self.characters.kinds[1:] == MARK)
        self.letters = self.characters.folded * in_word
        self.starts, self.ends = find_true_runs(in_word)
        self.hashes = self.characters.hasher.spans(self.starts, self.ends)
        self.rows = self.characters.text_at(self.starts)


@dataclass(frozen=True)
class _Features:
    """Character-level and word-level feature indices into the weight matrix, plus word lengths."""

    of_letters: np.ndarray
    of_words: np.ndarray
    lengths: np.ndarray


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language identification model, about 0.5 MB per language.

    ``lexicon`` holds the hashes of frequent words. ``listed_in`` encodes the languages that list each word, with a
    final entry for out-of-vocabulary words. ``transitions`` has one state per language plus a text boundary state.
    """

    languages: tuple[str, ...]
    lexicon: np.ndarray
    listed_in: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray

    def features(self, words: _Words, word_indices: np.ndarray) -> _Features:
        """Extract hashed features: character 1- to 3-grams, affixes of up to 4 letters, word identity and lexicons."""
        starts = words.starts[word_indices]
        ends = words.ends[word_indices]
        hashes = words.hashes[word_indices]
        positions = expand_ranges(starts, ends - starts)
        prev_letter, letter, next_letter = (
            words.letters[positions + shift].astype(np.uint64) for shift in (-1, 0, 1)
        )
        bigram = letter << 21 | prev_letter
        hasher = words.characters.hasher
        prefixes = [
            hasher.spans(starts, np.minimum(starts + size, ends)) for size in (2, 3, 4)
        ]
        suffixes = [
            hasher.spans(np.maximum(ends - size, starts), ends) for size in (1, 2, 3, 4)
        ]
        lexical = [hashes, self.listed_in[lookup_hashes(hashes, self.lexicon)]]
        templates = [
            letter,
            bigram,
            bigram << 21 | next_letter,
            *prefixes,
            *suffixes,
            *lexical,
        ]
        feature_ids = [
            (hash_columns(i, values) >> 64 - _FEATURE_BITS).view(np.int64)
            for i, values in enumerate(templates)
        ]
        return _Features(
            np.array(feature_ids[:3]), np.array(feature_ids[3:]), ends - starts
        )

    def emissions(self, features: _Features) -> np.ndarray:
        """Return the emission potentials of each word, with a final row for the text boundary."""
        letter_scores = feature_scores(self.weights, features.of_letters)
        scores = np.add.reduceat(
            letter_scores, lengths_to_offsets(features.lengths)[:-1]
        )
        scores = (scores + feature_scores(self.weights, features.of_words)).T.copy()
        emissions = np.zeros((scores.shape[1] + 1, len(self.languages) + 1))
        emissions[:-1, :-1] = np.exp(np.maximum(scores - scores.max(axis=0), -30)).T
        emissions[-1, -1] = 1
        return emissions

    def predict(self, texts: list[str]) -> list[pa.Array]:
        """Return each text's dominant language, that language's fraction of the words, and the language spans."""
        words = _Words(texts)
        encoded = pa.array(words.hashes).dictionary_encode()
        word_types = encoded.indices.to_numpy()
        unique_indices = np.empty(len(encoded.dictionary), np.intp)
        unique_indices[word_types] = np.arange(len(word_types))
        positions, chain = _chain(word_types, words.rows)
        emissions = self.emissions(self.features(words, unique_indices)).take(
            chain, axis=0
        )
        marginals = chain_marginals(emissions, np.exp(self.transitions))[0].take(
            positions, axis=0
        )[:, :-1]

        n_words = np.bincount(words.rows, minlength=len(texts))
        expected_counts = np.array(
            [np.bincount(words.rows, column, len(texts)) for column in marginals.T]
        )
        fractions = (expected_counts / np.maximum(n_words, 1)).round(6)
        language_names = pa.array([*self.languages, UNDETERMINED])
        predictions = language_names.take(
            np.where(n_words > 0, fractions.argmax(axis=0), len(self.languages))
        )
        return [
            predictions,
            pa.array(fractions.max(axis=0)),
            _build_language_spans(words, marginals.argmax(axis=1), language_names),
        ]


def _chain(
    items: np.ndarray, sequence_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate sequences with -1 separators and return item positions and the chain. Sequence ids must be sorted."""
    positions = np.arange(len(items)) + sequence_ids
    chain = np.full(positions.max(initial=0) + 2, -1)
    chain[positions] = items
    return positions, chain


def _build_language_spans(
    words: _Words, labels: np.ndarray, language_names: pa.Array
) -> pa.Array:
    group_starts, sizes = find_groups(words.rows, labels)
    rows = words.rows[group_starts]
    offsets = words.characters.offsets
    starts = words.starts[group_starts] - offsets[rows]
    ends = words.ends[group_starts + sizes - 1] - offsets[rows]
    fields = [
        starts.astype(np.int32),
        ends.astype(np.int32),
        language_names.take(labels[group_starts]),
    ]
    spans = pa.StructArray.from_arrays(fields, ["start", "end", "lang"])
    return pa.ListArray.from_arrays(
        np.searchsorted(rows, np.arange(len(offsets))), spans
    )


def fit_language_model(
    docs: DataFrame, rows_per_language: int = 500, passage_length: int = 1000
) -> LanguageModel:
    """Fit a model on the ``text`` of a bounded sample of rows with a non-null ``lang``.

    The sample has up to ``rows_per_language`` distinct texts per language and ``passage_length`` characters per text.
    The result does not depend on row order. If there are no labelled words, the only language is ``und``.
    """
    sample = sample_training_passages(
        docs, col("lang"), rows_per_language, passage_length
    )
    words = _Words([row.passage for row in sample])
    languages = tuple(sorted({sample[row].label for row in np.unique(words.rows)})) or (
        UNDETERMINED,
    )
    labels = np.searchsorted(languages, np.array([row.label for row in sample], str))[
        words.rows
    ]
    weights = np.zeros((1 << _FEATURE_BITS, len(languages)), np.float32)
    model = LanguageModel(
        languages,
        *_build_lexicon(words, labels),
        weights,
        np.zeros((len(languages) + 1,) * 2)
    )
    if len(languages) > 1:
        _train(model, words, labels)
    return model


def _build_lexicon(words: _Words, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    membership_codes: dict[int, int] = {}
    for label in np.unique(labels):
        hashes, counts = np.unique(words.hashes[labels == label], return_counts=True)
        for word_hash in hashes[
            np.argsort(-counts, kind="stable")[:_LEXICON_WORDS]
        ].tolist():
            membership_codes[word_hash] = (
                membership_codes.get(word_hash, 0) ^ hash_columns(label).item()
            )
    return np.array(list(membership_codes), np.uint64), np.array(
        [*membership_codes.values(), 0], np.uint64
    )


def _train(model: LanguageModel, words: _Words, labels: np.ndarray) -> None:
    """Maximise the conditional likelihood with AdaGrad, sampling a new batch of synthetic sequences at each step."""
    rng = np.random.default_rng(0)
    weight_optimizer = AdaGrad(model.weights, rate=0.08)
    transition_optimizer = AdaGrad(model.transitions, rate=0.5)
    passage_ends = np.searchsorted(words.rows, words.rows, "right")
    for _ in range(_TRAINING_STEPS):
        starts = rng.integers(len(labels), size=_RUNS_PER_STEP)
        sizes = np.minimum(
            rng.integers(1, _LONGEST_RUN + 1, _RUNS_PER_STEP),
            passage_ends[starts] - starts,
        )
        word_indices = expand_ranges(starts, sizes)
        sequence_ids = np.repeat(
            np.cumsum(rng.random(_RUNS_PER_STEP) < _END_SHARE), sizes
        )
        positions, chain = _chain(np.arange(len(word_indices)), sequence_ids)
        features = model.features(words, word_indices)
        marginals, expected_transitions = chain_marginals(
            model.emissions(features)[chain], np.exp(model.transitions)
        )

        targets = np.eye(len(model.transitions))[
            np.append(labels[word_indices], -1)[chain]
        ]
        observed_transitions = np.roll(targets, 1, axis=0).T @ targets
        observed_transitions[-1, -1] = 0
        errors = (targets - marginals)[positions, :-1]
        weight_optimizer.step_features(features.of_words, errors)
        weight_optimizer.step_features(
            features.of_letters, np.repeat(errors, features.lengths, axis=0)
        )
        transition_optimizer.step(observed_transitions - expected_transitions)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Label each word of ``text`` with the forward-backward algorithm and add three prediction columns.

    ``lang_pred`` is the language with the largest expected fraction of the words, with ties broken alphabetically,
    and ``score`` is that fraction. ``lang_spans`` lists the spans of each language as code point offsets.

    Each input row produces one output row, including duplicates, and is scored only on its own untruncated text.
    A text that is null or has no letters gets ``und`` with score 0. Existing prediction columns are overwritten;
    all other columns pass through unchanged, including nulls.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return annotate(
        docs,
        lambda texts: broadcast_model.value.predict(to_python_strings(texts)),
        _PREDICTION_SCHEMA,
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, least_score: float = 0.5
) -> DataFrame:
    """Return the unmodified rows whose language score is at least ``least_score``. Texts without letters score 0."""
    scored = identify_languages(docs.select(struct("*").alias("row"), "text"), model)
    return scored.filter(col("score") >= least_score).select("row.*")
