"""Compile multiple regular expressions into one minimal deterministic finite automaton (DFA) over bytes.

Patterns may use literals, ASCII classes, groups, ``|``, greedy quantifiers and ``(?i)``. They are converted to
Glushkov position automata, combined by subset construction and minimised with Moore's algorithm.
"""

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from re import _compiler, _parser
from typing import NamedTuple

import numpy as np

from ringbook.errors import RingbookError

# The input is split into lanes of this many bytes, which are scanned together with vectorized operations.
_LANE_BYTES = 128


@dataclass(frozen=True)
class Automaton:
    """A DFA with start state 0, next state ``transitions[state, classes[byte]]`` and ``accepts[state, pattern]``."""

    classes: np.ndarray
    transitions: np.ndarray
    accepts: np.ndarray

    def run(self, data: np.ndarray) -> np.ndarray:
        """Return the state after each byte.

        All lanes are first scanned speculatively from state 0. If the previous lane ended in a different state, the
        lane is rescanned from that state until both scans converge, which usually takes only a few bytes.
        """
        n_classes = self.transitions.shape[1]
        table = (
            (self.transitions * n_classes)
            .ravel()
            .astype(np.min_scalar_type(self.transitions.size))
        )
        symbols = np.frombuffer(
            data.tobytes().translate(self.classes.tobytes()), np.uint8
        )
        symbols = (
            np.pad(symbols, (0, -len(data) % _LANE_BYTES))
            .reshape(-1, _LANE_BYTES)
            .T.copy()
        )
        states = np.empty(symbols.shape, table.dtype)
        state = start_states = np.zeros(symbols.shape[1], table.dtype)
        for step in range(_LANE_BYTES):
            state = states[step] = table.take(state + symbols[step])
        while len(lanes := np.flatnonzero(start_states[1:] != states[-1, :-1]) + 1):
            state = start_states[lanes] = states[-1, lanes - 1]
            for step in range(_LANE_BYTES):
                state = table.take(state + symbols[step, lanes])
                differs = state != states[step, lanes]
                lanes, state = lanes[differs], state[differs]
                if not len(lanes):
                    break
                states[step, lanes] = state
        return states.T.ravel()[: len(data)] // n_classes

    def longest_match(self, data: memoryview, pattern: int) -> int:
        """Return the length of the longest prefix of ``data`` that matches an anchored pattern, or 0 if none does."""
        state = longest = 0
        for length, byte in enumerate(data, 1):
            state, previous = (
                self.transitions.item(state, self.classes.item(byte)),
                state,
            )
            if self.accepts.item(state, pattern):
                longest = length
            elif state == previous and (self.transitions[state] == state).all():
                break
        return longest


class _Fragment(NamedTuple):
    """The first and last position sets of a subexpression, and whether it can match the empty string."""

    first: frozenset[int] = frozenset()
    last: frozenset[int] = frozenset()
    optional: bool = True


class _PositionNFA:
    """A Glushkov NFA, with one state for each pattern position that consumes a byte."""

    def __init__(self, backwards: bool) -> None:
        self.backwards = backwards
        self.reads: list[list[bool]] = []
        self.follow: list[set[int]] = []

    def sequence(self, items: _parser.SubPattern, flags: int) -> _Fragment:
        fragments = [
            self._item(items[index : index + 1], flags) for index in range(len(items))
        ]
        return self._chain(reversed(fragments) if self.backwards else fragments)

    def _item(self, item: _parser.SubPattern, flags: int) -> _Fragment:
        match item[0]:
            case (_parser.LITERAL | _parser.NOT_LITERAL | _parser.IN | _parser.ANY, _):
                byte_regex = _compiler.compile(item, flags)
                self.reads.append(
                    [byte_regex.match(bytes([byte])) is not None for byte in range(256)]
                )
                self.follow.append(set())
                position = frozenset([len(self.reads) - 1])
                return _Fragment(position, position, False)
            case (_parser.SUBPATTERN, (_, added_flags, 0, inner)):
                return self.sequence(inner, flags | added_flags)
            case (_parser.BRANCH, (_, branches)):
                first_sets, last_sets, optionals = zip(
                    *(self.sequence(branch, flags) for branch in branches)
                )
                return _Fragment(
                    frozenset().union(*first_sets),
                    frozenset().union(*last_sets),
                    any(optionals),
                )
            case (_parser.MAX_REPEAT, (min_count, max_count, inner)):
                unbounded = max_count == _parser.MAXREPEAT
                copies = [
                    self.sequence(inner, flags)
                    for _ in range(max(min_count, 1) if unbounded else max_count)
                ]
                if unbounded:
                    self._join(copies[-1], copies[-1])
                return self._chain(
                    copies[:min_count]
                    + [copy._replace(optional=True) for copy in copies[min_count:]]
                )
        raise RingbookError(
            f"a finite automaton cannot express {item[0][0]} in a pattern"
        )

    def _chain(self, fragments: Iterable[_Fragment]) -> _Fragment:
        return reduce(self._join, fragments, _Fragment())

    def _join(self, left: _Fragment, right: _Fragment) -> _Fragment:
        for position in left.last:
            self.follow[position] |= right.first
        return _Fragment(
            left.first | right.first if left.optional else left.first,
            left.last | right.last if right.optional else right.last,
            left.optional and right.optional,
        )


def compile_patterns(
    patterns: Sequence[str], anchored: bool, backwards: bool = False
) -> Automaton:
    """Compile all patterns into a single DFA.

    If ``anchored``, it accepts when the entire input read so far matches a pattern; otherwise when any suffix does.
    ``backwards`` compiles it for scanning the input in reverse.
    """
    nfa = _PositionNFA(backwards)
    parsed = [_parser.parse(pattern.encode(), re.ASCII) for pattern in patterns]
    fragments = [nfa.sequence(items, items.state.flags) for items in parsed]
    if not fragments or any(fragment.optional for fragment in fragments):
        raise RingbookError(
            "there must be a pattern, and none may match the empty text"
        )
    class_masks, classes = np.unique(np.array(nfa.reads).T, axis=0, return_inverse=True)
    positions_by_class = [
        frozenset(np.flatnonzero(mask).tolist()) for mask in class_masks
    ]
    start_positions = frozenset().union(*(fragment.first for fragment in fragments))
    nfa.follow.append(set(start_positions))

    subsets = [frozenset([len(nfa.reads)])]
    state_ids, transitions = {subsets[0]: 0}, []
    for subset in subsets:
        reachable = frozenset(() if anchored else start_positions).union(
            *(nfa.follow[position] for position in subset)
        )
        targets = [reachable & positions for positions in positions_by_class]
        for target in targets:
            if state_ids.setdefault(target, len(subsets)) == len(subsets):
                subsets.append(target)
        transitions.append([state_ids[target] for target in targets])
    accepts = [
        [not subset.isdisjoint(fragment.last) for fragment in fragments]
        for subset in subsets
    ]
    return Automaton(
        classes.astype(np.uint8),
        *_minimise_dfa(np.array(transitions), np.array(accepts)),
    )


def _minimise_dfa(
    transitions: np.ndarray, accepts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge equivalent states by partition refinement. The start state remains state 0."""
    signatures, n_blocks = accepts, 0
    while True:
        block_ids: dict[bytes, int] = {}
        block = np.array(
            [block_ids.setdefault(row.tobytes(), len(block_ids)) for row in signatures]
        )
        if len(block_ids) == n_blocks:
            representatives = np.unique(block, return_index=True)[1]
            return block[transitions[representatives]], accepts[representatives]
        signatures, n_blocks = np.column_stack([block, block[transitions]]), len(
            block_ids
        )
