"""Binary labeling with unary and pairwise costs, solved as a minimum cut (Greig, Porteous and
Seheult, 1989)."""

import itertools
from collections.abc import Iterable, Sequence


def min_cut_source_set(
    scores: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> set[int]:
    """Return the smallest node set that maximizes total score minus the weight of the cut edges.

    A positive score is a capacity from the source, and a negative one a capacity to the sink. Flow
    is pushed from each node along shortest augmenting paths to unsaturated sink arcs. If no such
    path exists, all reachable nodes are permanently on the source side and later searches skip them.
    """
    excess = list(scores)
    residual: list[dict[int, int]] = [{} for _ in scores]
    for a, b, weight in edges:
        residual[a][b] = residual[b][a] = residual[a].get(b, 0) + weight

    source_set: set[int] = set()
    for start in range(len(excess)):
        while excess[start] > 0 and start not in source_set:
            predecessors, end = _find_augmenting_path(
                start, excess, residual, source_set
            )
            if end is None:
                source_set.update(predecessors)
                break
            path = [end]
            while path[-1] != start:
                path.append(predecessors[path[-1]])
            arcs = list(itertools.pairwise(reversed(path)))
            flow = min(excess[start], -excess[end], *(residual[a][b] for a, b in arcs))
            excess[start] -= flow
            excess[end] += flow
            for a, b in arcs:
                residual[a][b] -= flow
                residual[b][a] += flow
    return source_set


def _find_augmenting_path(
    start: int,
    excess: Sequence[int],
    residual: Sequence[dict[int, int]],
    source_set: set[int],
) -> tuple[dict[int, int], int | None]:
    """Return the BFS tree from `start` and the first node with residual sink capacity, if any."""
    predecessors, queue = {start: start}, [start]
    for node in queue:
        for neighbor, capacity in residual[node].items():
            if capacity and neighbor not in predecessors and neighbor not in source_set:
                predecessors[neighbor] = node
                if excess[neighbor] < 0:
                    return predecessors, neighbor
                queue.append(neighbor)
    return predecessors, None
