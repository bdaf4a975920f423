"""Minimum-cost binary labelling of a graph's nodes, solved as a minimum s-t cut."""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Sequence


def min_cut_source_side(
    terminal_capacities: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> set[int]:
    """Return the smallest set of nodes that forms the source side of a minimum cut.

    A positive terminal capacity connects the source to a node, and a negative one connects the
    node to the sink. Each edge is an undirected `(u, v, capacity)` tuple.

    Flow is pushed from each node in turn along shortest augmenting paths. If a search cannot reach
    the sink, none of the nodes it visited ever will, so later searches skip them.
    """
    excess = list(terminal_capacities)
    residual: list[dict[int, int]] = [{} for _ in excess]
    for u, v, capacity in edges:
        residual[u][v] = residual[v][u] = residual[u].get(v, 0) + capacity

    source_side: set[int] = set()
    for start in range(len(excess)):
        while excess[start] > 0 and start not in source_side:
            parents, queue = {start: start}, deque([start])
            while queue and excess[queue[0]] >= 0:
                node = queue.popleft()
                for neighbour, capacity in residual[node].items():
                    if (
                        capacity
                        and neighbour not in parents
                        and neighbour not in source_side
                    ):
                        parents[neighbour] = node
                        queue.append(neighbour)
            if not queue:
                source_side.update(parents)
                break
            path, node = [], queue[0]
            while node != start:
                path.append((parents[node], node))
                node = parents[node]
            flow = min(
                excess[start], -excess[queue[0]], *(residual[a][b] for a, b in path)
            )
            excess[start] -= flow
            excess[queue[0]] += flow
            for u, v in path:
                residual[u][v] -= flow
                residual[v][u] += flow
    return source_side
