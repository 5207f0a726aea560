"""Vectorised byte-pair encoding (BPE) of plain words, several times faster than encoding each word separately."""

import json

import numpy as np
import pandas as pd
from tokenizers import Tokenizer

from ringbook.llm.arrays import lengths_to_offsets

# A plain word consists of these Latin and Cyrillic letters, with an optional leading space. No tokenizer splits it or
# normalises its letters based on context. Word length is capped because each merge step scans the whole word.
_LETTERS = [
    char
    for char in map(chr, [*range(0x130), *range(0x131, 0x180), *range(0x400, 0x460)])
    if char.isalpha()
]
_MAX_WORD_LENGTH = 48

_NONE, _NOT_PLAIN = -1, -2


class WordMerger:
    """Batch BPE encoder built from a tokenizer's merge rules and each letter's normalised, pre-tokenized symbols."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        model = json.loads(tokenizer.to_str())["model"]
        vocabulary = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        merges = np.array(
            [
                [vocabulary[a], vocabulary[b], vocabulary[a + b]]
                for a, b in model["merges"]
            ],
            np.int64,
        )
        self._pairs = pd.Index(merges[:, 0] << 32 | merges[:, 1])
        self._results = merges[:, 2]
        self._symbols = np.full((ord(_LETTERS[-1]) + 2, 2), _NOT_PLAIN)
        self._at_end = np.arange(tokenizer.get_vocab_size())
        for char in (" ", *_LETTERS):
            text = (
                tokenizer.normalizer.normalize_str(char)
                if tokenizer.normalizer
                else char
            )
            if tokenizer.pre_tokenizer:
                text = "".join(
                    piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)
                )
            if len(text) <= 2 and all(
                symbol in vocabulary and symbol + suffix in vocabulary
                for symbol in text
            ):
                ids = [vocabulary[symbol] for symbol in text]
                self._symbols[ord(char)] = [*ids, _NONE, _NONE][:2]
                self._at_end[ids] = [vocabulary[symbol + suffix] for symbol in text]

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-word offsets. Words that are not plain produce no tokens."""
        code_points = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        symbols = self._symbols.take(code_points, axis=0, mode="clip")
        word_indices = np.repeat(np.arange(len(words)), lengths)
        is_inner_space = (code_points == ord(" ")) & (
            np.diff(word_indices, prepend=-1) == 0
        )
        is_plain = lengths <= _MAX_WORD_LENGTH
        is_plain[word_indices[(symbols[:, 0] == _NOT_PLAIN) | is_inner_space]] = False
        positions = np.flatnonzero((symbols >= 0) & is_plain[word_indices, None])
        ids = symbols.ravel()[positions]
        word_indices = word_indices[positions // 2]

        sizes = np.bincount(word_indices)
        merged_ids = self._merge(ids, sizes[sizes > 0])
        is_token = merged_ids != _NONE
        return merged_ids[is_token], lengths_to_offsets(
            np.bincount(word_indices[is_token], minlength=len(words))
        )

    def _merge(self, ids: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Return each token at its first symbol's position. Each step merges every word's leftmost lowest-rank pair."""
        last_indices = np.cumsum(sizes) - 1
        ids[last_indices] = self._at_end[ids[last_indices]]
        tokens = ids.copy()
        positions = np.arange(len(ids))
        no_merge_rank = len(self._results)
        ranks = np.full(len(ids), _NONE)
        while len(ids):
            stale = np.flatnonzero(ranks == _NONE)
            pair_ranks = self._pairs.get_indexer(
                ids[stale] << 32 | ids.take(stale + 1, mode="clip")
            )
            ranks[stale] = np.where(pair_ranks < 0, no_merge_rank, pair_ranks)
            ranks[last_indices] = no_merge_rank
            best_pairs = np.minimum.reduceat(
                ranks << 32 | np.arange(len(ids)), last_indices - sizes + 1
            )
            can_merge = best_pairs >> 32 < no_merge_rank
            left = best_pairs[can_merge] & 0xFFFFFFFF
            is_active = np.repeat(can_merge, sizes)
            tokens[positions[left]] = ids[left] = self._results[ranks[left]]
            tokens[positions[left + 1]], is_active[left + 1] = _NONE, False
            # Invalidate only the ranks of pairs adjacent to a merge; the other cached ranks are still valid.
            ranks[left] = ranks[left - 1] = _NONE
            ids = ids[is_active]
            positions = positions[is_active]
            ranks = ranks[is_active]
            sizes = sizes[can_merge] - 1
            last_indices = np.cumsum(sizes) - 1
        return tokens
