"""Inference and gradient steps for linear-chain and semi-Markov conditional random fields."""

from bisect import bisect_left
from math import isqrt

import numpy as np
import pyarrow as pa


class AdaGrad:
    """In-place gradient ascent on ``weights``. Each weight's step size decays as its squared gradients accumulate."""

    def __init__(self, weights: np.ndarray, rate: float) -> None:
        self._weights, self._rate = weights, rate
        self._squares = np.full(weights.shape, 0.1, np.float32)

    def step(
        self, gradient: np.ndarray, rows: np.ndarray | slice = slice(None)
    ) -> None:
        """Apply a gradient update to the given rows of the weights."""
        self._squares[rows] += gradient**2
        self._weights[rows] += self._rate * gradient / np.sqrt(self._squares[rows])

    def step_features(self, features: np.ndarray, errors: np.ndarray) -> None:
        """Apply a sparse update from ``errors[item, label]`` to the rows indexed by ``features[template, item]``."""
        encoded = pa.array(features.ravel()).dictionary_encode()
        codes = encoded.indices.to_numpy().astype(np.intp)
        gradient = [
            np.bincount(codes, np.tile(column, len(features)), len(encoded.dictionary))
            for column in errors.T
        ]
        self.step(np.column_stack(gradient), encoded.dictionary.to_numpy())


def feature_scores(weights: np.ndarray, features: np.ndarray) -> np.ndarray:
    """Return ``scores[item, label]``, the sum of the weight rows indexed by ``features[template, item]``."""
    return sum(weights.take(template, axis=0) for template in features)


def chain_marginals(
    emissions: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run forward-backward on one chain and return ``marginals[position, state]`` and expected transition counts.

    ``emissions[position, state]`` and ``transitions[from, to]`` are potentials, not log-potentials. The last state
    is the start/stop boundary state; its self-transitions are not counted.

    The chain is split into chunks that are processed together with vectorized operations. Computing each chunk's
    matrix product first gives exact messages at the chunk boundaries, so long texts need neither a loop iteration
    per word nor an approximation.
    """
    length, n_states = emissions.shape
    chunk_size = isqrt(length // 4) + 1
    boundary = np.eye(n_states)[-1]
    padded = np.concatenate(
        [emissions, np.tile(boundary, (chunk_size - length % chunk_size, 1))]
    )
    chunks = padded.reshape(-1, chunk_size, n_states).transpose(1, 2, 0).copy()
    transitions_t = transitions.T.copy()

    products = np.eye(n_states)[:, :, None]
    for emission in chunks:
        products = (transitions_t @ products) * emission
        products /= products.sum(axis=(0, 1))
    products = products.transpose(2, 0, 1).copy()
    chunk_alphas = [boundary]
    chunk_betas = [np.ones(n_states)]
    for forward_product, backward_product in zip(products[:-1], products[:0:-1]):
        chunk_alphas.append(
            (message := chunk_alphas[-1] @ forward_product) / message.sum()
        )
        chunk_betas.append(
            (message := backward_product @ chunk_betas[-1]) / message.sum()
        )

    forward = np.empty((chunk_size + 1, *chunks.shape[1:]))
    forward[0] = np.array(chunk_alphas).T
    for step, emission in enumerate(chunks):
        message = (transitions_t @ forward[step]) * emission
        forward[step + 1] = message / message.sum(axis=0)
    backward = np.array(chunk_betas[::-1]).T
    expected = np.zeros_like(transitions)
    for step in reversed(range(chunk_size)):
        predicted = transitions_t @ forward[step]
        likelihood = chunks[step] * backward
        likelihood /= (predicted * likelihood).sum(axis=0)
        chunks[step] = predicted * likelihood
        expected += forward[step] @ likelihood.T
        backward = transitions @ likelihood
    expected[-1, -1] = 0
    return (
        chunks.transpose(2, 0, 1).reshape(-1, n_states)[:length],
        expected * transitions,
    )


def segment_marginals(
    potentials: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run semi-Markov forward-backward on short sequences and return segment marginals and expected transition counts.

    ``potentials[start, length - 1, sequence, label]`` is zero where there is no candidate. A token outside all
    segments has potential 1, and ``transitions[from, to]`` applies between adjacent segments.
    """
    n_tokens, max_length, n_sequences, n_labels = potentials.shape
    alpha_end = np.zeros((n_tokens + max_length, n_sequences, n_labels))
    alpha_start = np.empty((n_tokens, n_sequences, n_labels))
    alpha_outside = np.ones((n_sequences, 1))
    for token in range(n_tokens):
        alpha_start[token] = alpha_outside + alpha_end[token] @ transitions
        alpha_end[token + 1 : token + 1 + max_length] += (
            alpha_start[token] * potentials[token]
        )
        alpha_outside = alpha_outside + alpha_end[token].sum(axis=1, keepdims=True)

    beta_end = np.ones_like(alpha_end)
    beta_start = np.empty_like(alpha_start)
    total = np.ones((n_sequences, 1))
    for token in reversed(range(n_tokens)):
        beta_start[token] = (
            potentials[token] * beta_end[token + 1 : token + 1 + max_length]
        ).sum(axis=0)
        beta_end[token] = total + beta_start[token] @ transitions.T
        total = total + beta_start[token].sum(axis=1, keepdims=True)

    ends = np.arange(n_tokens)[:, None] + np.arange(1, max_length + 1)
    marginals = (alpha_start / total)[:, None] * potentials * beta_end[ends]
    return (
        marginals,
        (alpha_end[:n_tokens] / total).reshape(-1, n_labels).T
        @ beta_start.reshape(-1, n_labels)
        * transitions,
    )


def viterbi_decode_segments(
    candidates: list[tuple[int, int, int, float]], transitions: np.ndarray
) -> list[tuple[int, int, int]]:
    """Select the highest-scoring set of disjoint ``(start, end, label)`` candidates with semi-Markov Viterbi.

    Tokens outside all segments score 0, and ``transitions[from, to]`` is added between adjacent segments.
    """
    candidates = sorted(candidates, key=lambda candidate: candidate[1])
    ends = [candidate[1] for candidate in candidates]
    path_scores = []
    backpointers = []
    prefix_best = [(0.0, -1)]
    for index, (start, _, label, score) in enumerate(candidates):
        adjacent = range(bisect_left(ends, start), bisect_left(ends, start + 1))
        options = [
            (path_scores[prev] + transitions[candidates[prev][2], label], prev)
            for prev in adjacent
        ]
        best_score, predecessor = max([prefix_best[adjacent.start], *options])
        path_scores.append(best_score + score)
        backpointers.append(predecessor)
        prefix_best.append(max(prefix_best[-1], (path_scores[-1], index)))
    segments, index = [], prefix_best[-1][1]
    while index >= 0:
        segments.append(candidates[index][:3])
        index = backpointers[index]
    return segments[::-1]
