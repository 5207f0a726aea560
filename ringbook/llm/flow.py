"""Minimum-cost flow for networks that scale with the number of shards rather than with their content."""

import math
from collections import defaultdict, deque
from collections.abc import Hashable, Iterable, Iterator, Sequence
from typing import NamedTuple


class Arc(NamedTuple):
    """A directed edge from ``tail`` to ``head`` with a ``capacity`` and a non-negative ``cost`` per unit of flow."""

    tail: Hashable
    head: Hashable
    capacity: int
    cost: int = 0


def min_cost_max_flow(
    arcs: Sequence[Arc], source: Hashable, sink: Hashable
) -> list[tuple[int, list[Hashable]]]:
    """Return a minimum-cost maximum flow, decomposed into ``(amount, nodes between source and sink)`` paths.

    Uses the primal-dual method: each phase finds the shortest paths in the residual graph and saturates all of them.
    """
    # Residual arc 2i is arc i, and 2i + 1 is its reverse arc.
    heads = [node for arc in arcs for node in (arc.head, arc.tail)]
    costs = [cost for arc in arcs for cost in (arc.cost, -arc.cost)]
    residual = [amount for arc in arcs for amount in (arc.capacity, 0)]
    # Break cost ties by hop count so that the shortest-path subgraph is acyclic.
    lengths = [cost * len(heads) + 1 for cost in costs]
    while sink in (
        distance := _shortest_distances(
            _residual_adjacency(range(len(residual)), heads, residual),
            heads,
            lengths,
            source,
        )
    ):
        reachable = (
            arc
            for arc in range(len(residual))
            if residual[arc] and heads[arc ^ 1] in distance
        )
        admissible = (
            arc
            for arc in reachable
            if distance[heads[arc ^ 1]] + lengths[arc] == distance[heads[arc]]
        )
        for amount, path in _fill(
            _residual_adjacency(admissible, heads, residual),
            heads,
            residual,
            source,
            sink,
        ):
            for arc in path:
                residual[arc ^ 1] += amount
    flow = [residual[arc ^ 1] for arc in range(len(residual))]
    paths = _fill(
        _residual_adjacency(range(0, len(residual), 2), heads, flow),
        heads,
        flow,
        source,
        sink,
    )
    return [(amount, [heads[arc] for arc in path[:-1]]) for amount, path in paths]


def _residual_adjacency(
    arcs: Iterable[int], heads: list[Hashable], residual: list[int]
) -> dict[Hashable, deque[int]]:
    adjacency = defaultdict(deque)
    for arc in arcs:
        if residual[arc]:
            adjacency[heads[arc ^ 1]].append(arc)
    return adjacency


def _shortest_distances(
    adjacency: dict, heads: list[Hashable], lengths: list[int], source: Hashable
) -> dict[Hashable, int]:
    distance, updated = {source: 0}, {source}
    while updated:
        frontier, updated = updated, set()
        for node in frontier:
            for arc in adjacency[node]:
                if distance[node] + lengths[arc] < distance.get(heads[arc], math.inf):
                    distance[heads[arc]] = distance[node] + lengths[arc]
                    updated.add(heads[arc])
    return distance


def _fill(
    adjacency: dict,
    heads: list[Hashable],
    residual: list[int],
    source: Hashable,
    sink: Hashable,
) -> Iterator[tuple[int, list[int]]]:
    """Yield the ``(amount, path)`` pairs of a blocking flow, reducing ``residual`` in place. The graph must be acyclic."""
    path: list[int] = []
    while adjacency[source]:
        node = heads[path[-1]] if path else source
        if node == sink:
            bottleneck = min(residual[arc] for arc in path)
            for arc in path:
                residual[arc] -= bottleneck
            yield bottleneck, path
            path = []
        elif not adjacency[node]:
            adjacency[heads[path.pop() ^ 1]].popleft()
        elif residual[adjacency[node][0]]:
            path.append(adjacency[node][0])
        else:
            adjacency[node].popleft()
