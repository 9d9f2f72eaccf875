"""Community detection within a single small connected component.

Modularity is a sum over communities, so each component can be processed independently given `m`,
the edge count of the whole graph. Scaled by 4 * m * m it is an integer: 4 * m * intra-community
edges minus the squared degree sums. All comparisons use this scaled value.
"""

import itertools

import numpy as np
import pyarrow as pa

from tastemill.kernels.graphs import exact_betweenness, index_edges, label_components
from tastemill.kernels.hashing import xxhash64


def rescoring_table(m: int, closeness: float, group: pa.Table) -> pa.Table:
    """Run Girvan-Newman: repeatedly remove edges whose betweenness is at least `closeness` times
    the maximum, and label vertices by the highest-modularity partition found. Betweenness is
    recomputed only for components that lost an edge."""
    ids, src, dst = index_edges(
        group.sort_by([("src", "ascending"), ("dst", "ascending")])
    )
    best_labels = label_components(len(ids), src, dst)
    upper_bound, best_modularity = _modularity_with_bound(m, best_labels, src, dst)
    labels, scores = best_labels, np.zeros(len(src))
    remaining = stale = np.ones(len(src), bool)
    while upper_bound > best_modularity and remaining.any():
        if stale.any():
            scores[stale] = _scores(len(ids), src[stale], dst[stale])
        removed = remaining & (scores >= closeness * scores[remaining].max())
        remaining = remaining & ~removed
        is_affected = np.bincount(labels[src[removed]], minlength=len(ids))[labels] > 0
        stale = remaining & is_affected[src]
        new_labels = np.where(
            is_affected, label_components(len(ids), src[stale], dst[stale]), labels
        )
        if (new_labels == labels).all():
            continue
        labels = new_labels
        upper_bound, modularity = _modularity_with_bound(m, labels, src, dst)
        if modularity > best_modularity:
            best_labels, best_modularity = labels, modularity
    return pa.table({"id": ids, "label": ids[best_labels]})


def louvain_table(m: int, attempts: int, group: pa.Table) -> pa.Table:
    """Label vertices by the best of `attempts` differently seeded Louvain runs (first on ties)."""
    ids, src, dst = index_edges(group)
    weights = np.ones(len(src))
    runs = [
        _louvain(m, xxhash64(ids, seed), src, dst, weights) for seed in range(attempts)
    ]
    best_labels = max(
        runs, key=lambda labels: _modularity_with_bound(m, labels, src, dst)[1]
    )
    is_internal = best_labels[src] == best_labels[dst]
    return pa.table(
        {
            "id": ids,
            "label": ids[
                label_components(len(ids), src[is_internal], dst[is_internal])
            ],
        }
    )


def moving_turn(sweep: int) -> tuple[int, int, int]:
    """Return `(seed, bucket, n_buckets)`; only vertices hashed to `bucket` may move in this sweep.

    Neighbors that move simultaneously could swap communities forever, so they move in separate hash
    buckets, and the number of buckets grows with the number of sweeps.
    """
    return sweep // 2, sweep % 2, 2 + sweep // 32


def _scores(n_vertices: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Compute the rounded edge betweenness in the subgraph formed by the given edges."""
    is_endpoint = np.zeros(n_vertices, bool)
    is_endpoint[src] = is_endpoint[dst] = True
    local_index = is_endpoint.cumsum() - 1
    return (
        exact_betweenness(local_index[-1] + 1, local_index[src], local_index[dst])
        .round(9)
        .round(6)
    )


def _modularity_with_bound(
    m: int, labels: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> tuple[int, int]:
    """Return an upper bound for any refinement of this partition, and its own scaled modularity."""
    upper_bound = 4 * m * int(np.count_nonzero(labels[src] == labels[dst]))
    volumes = np.bincount(labels[np.concatenate([src, dst])])
    return upper_bound, upper_bound - int(volumes @ volumes)


def _louvain(
    m: int, hashes: np.ndarray, src: np.ndarray, dst: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Run local moving, recurse on the aggregated graph, then refine with local moving again."""
    n, vertices = len(hashes), np.arange(len(hashes))
    degrees = np.bincount(np.concatenate([src, dst]), np.tile(weights, 2), n)
    # A zero-weight self-loop on every vertex makes its current community a candidate.
    tails = np.concatenate([src, dst, vertices])
    heads = np.concatenate([dst, src, vertices])
    arc_weights = np.concatenate([np.tile(weights * (src != dst), 2), np.zeros(n)])

    def move_vertices(labels: np.ndarray) -> np.ndarray:
        for seed, bucket, n_buckets in map(moving_turn, itertools.count()):
            candidates, arc_to_candidate = np.unique(
                tails * n + labels[heads], return_inverse=True
            )
            vertex, community = np.divmod(candidates, n)
            is_current = community == labels[vertex]
            other_volume = (
                np.bincount(labels, degrees, n)[community]
                - degrees[vertex] * is_current
            )
            gain = (
                np.bincount(arc_to_candidate, arc_weights) * (2.0 * m)
                - degrees[vertex] * other_volume
            )
            ranked = community[
                np.lexsort((hashes[community], is_current, gain, vertex))
            ]
            best_labels = ranked[np.bincount(vertex).cumsum() - 1]
            if (best_labels == labels).all():
                return labels
            labels = np.where(
                xxhash64(hashes, seed) % n_buckets == bucket, best_labels, labels
            )

    communities, membership = np.unique(move_vertices(vertices), return_inverse=True)
    if len(communities) == n:
        return vertices
    return move_vertices(
        communities[
            _louvain(m, hashes[communities], membership[src], membership[dst], weights)[
                membership
            ]
        ]
    )
