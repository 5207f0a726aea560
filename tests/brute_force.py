"""Brute-force reference implementations, over lists of dicts, of jobs that are hard to express in SQL."""

from collections import defaultdict
from collections.abc import Hashable, Iterable, Mapping

from ringbook import schemas
from tests.support import make_row


def apply_changes(calls: Iterable[dict], changes: Iterable[dict]) -> list[dict]:
    """Apply the change feed one change at a time and return the resulting ledger."""
    ledger = {call["uuid"]: dict(call) for call in calls}
    for change in sorted(changes, key=lambda change: change["change_id"]):
        op, uuid = change["op"], change["uuid"]
        required = {name: change[name] for name in schemas.LEDGER_REQUIRED_COLUMNS}
        if op == "insert" and None not in required.values():
            ledger.setdefault(uuid, make_row("calls", **required))
        elif op == "update" and uuid in ledger:
            ledger[uuid] |= {
                name: change[name] for name in schemas.FEED_UPDATABLE_COLUMNS
            }
        elif op == "delete":
            ledger.pop(uuid, None)
    return list(ledger.values())


def build_adjacency(edges: Iterable[tuple[Hashable, Hashable]]) -> dict[Hashable, set]:
    """Build the adjacency sets of an undirected graph."""
    adjacency = defaultdict(set)
    for a, b in edges:
        adjacency[a].add(b)
        adjacency[b].add(a)
    return adjacency


def shortest_distances(
    graph: Mapping[Hashable, set], start: Hashable
) -> dict[Hashable, int]:
    """Return the hop count from ``start`` to every reachable node, using breadth-first search."""
    distances, frontier, depth = {}, {start}, 0
    while frontier:
        distances |= dict.fromkeys(frontier, depth)
        frontier = {
            neighbour for node in frontier for neighbour in graph.get(node, ())
        } - distances.keys()
        depth += 1
    return distances
