"""Tests for linear-chain and semi-Markov CRF inference against brute-force enumeration of all labellings."""

from itertools import pairwise, product

import numpy as np
import pytest

from ringbook.llm.crf import viterbi_decode_segments, chain_marginals, segment_marginals


@pytest.mark.parametrize("length", [1, 2, 5, 8])
def test_vectorized_forward_backward_matches_brute_force(length):
    rng = np.random.default_rng(length)
    emissions = rng.random((length, 3)) * [1, 1, 0]
    transitions = rng.random((3, 3))
    marginals = np.zeros((length, 3))
    counts = np.zeros((3, 3))
    for labels in product(range(2), repeat=length):
        steps = list(pairwise([2, *labels, 2]))
        weight = emissions[range(length), labels].prod() * np.prod(
            [transitions[step] for step in steps]
        )
        marginals[range(length), labels] += weight
        np.add.at(counts, tuple(zip(*steps)), weight)
    actual_marginals, actual_counts = chain_marginals(emissions, transitions)
    assert actual_marginals == pytest.approx(marginals / marginals[0].sum())
    assert actual_counts == pytest.approx(counts / marginals[0].sum())


def enumerate_segmentations(start, n_tokens, max_length):
    if start == n_tokens:
        yield []
        return
    yield from enumerate_segmentations(start + 1, n_tokens, max_length)
    for end, label in product(
        range(start + 1, min(start + max_length, n_tokens) + 1), range(2)
    ):
        yield from (
            [(start, end, label), *rest]
            for rest in enumerate_segmentations(end, n_tokens, max_length)
        )


@pytest.mark.parametrize("seed", range(5))
def test_semi_markov_inference_matches_brute_force(seed):
    rng = np.random.default_rng(seed)
    n_tokens = 5
    max_length = 3
    scores = rng.normal(size=(n_tokens, max_length, 2)) - 0.5
    transitions = rng.normal(size=(2, 2))
    scores[np.add.outer(range(n_tokens), range(max_length)) >= n_tokens] = -np.inf

    def get_adjacent_label_pairs(segments):
        return [(a[2], b[2]) for a, b in pairwise(segments) if a[1] == b[0]]

    def score_segmentation(segments):
        segment_score = sum(
            scores[start, end - start - 1, label] for start, end, label in segments
        )
        return segment_score + sum(
            transitions[pair] for pair in get_adjacent_label_pairs(segments)
        )

    segmentations = list(enumerate_segmentations(0, n_tokens, max_length))
    weights = np.exp(list(map(score_segmentation, segmentations)))
    marginals = np.zeros_like(scores)
    counts = np.zeros_like(transitions)
    for segments, probability in zip(segmentations, weights / weights.sum()):
        for start, end, label in segments:
            marginals[start, end - start - 1, label] += probability
        for pair in get_adjacent_label_pairs(segments):
            counts[pair] += probability
    actual_marginals, actual_counts = segment_marginals(
        np.exp(scores)[:, :, None], np.exp(transitions)
    )
    assert actual_marginals[:, :, 0] == pytest.approx(marginals)
    assert actual_counts == pytest.approx(counts)

    candidates = [
        (start, start + n + 1, label, score)
        for (start, n, label), score in np.ndenumerate(scores)
    ]
    assert viterbi_decode_segments(candidates, transitions) == max(
        segmentations, key=score_segmentation
    )
