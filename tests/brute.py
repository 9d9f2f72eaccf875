"""Brute-force reference implementations that follow the algorithms' definitions directly."""

import itertools
import math
from collections import Counter, defaultdict
from collections.abc import Iterable
from fractions import Fraction

import numpy as np

Edge = tuple[int, int]


def frequent_itemsets(baskets: Iterable[set], min_support: int) -> dict[tuple, int]:
    """Find frequent itemsets by counting every subset of every basket."""
    counts = Counter(
        subset
        for basket in baskets
        for size in range(1, len(basket) + 1)
        for subset in itertools.combinations(sorted(basket), size)
    )
    return {subset: n for subset, n in counts.items() if n >= min_support}


def closed_itemsets(
    baskets: Iterable[set], min_support: int
) -> list[tuple[list, int, bool]]:
    """Return each closed frequent itemset as (items, support, is_maximal)."""
    frequent = frequent_itemsets(baskets, min_support)
    max_superset_support = Counter()
    for items, support in frequent.items():
        for subset in itertools.combinations(items, len(items) - 1):
            max_superset_support[subset] = max(max_superset_support[subset], support)
    return [
        (list(s), n, not max_superset_support[s])
        for s, n in frequent.items()
        if max_superset_support[s] < n
    ]


def centroid(points: list) -> list[float]:
    """Return the coordinate-wise mean."""
    return [math.fsum(axis) / len(points) for axis in zip(*points)]


def linkage(clusters: dict[int, list]) -> list[tuple]:
    """Return centroid-linkage merges as (step, a, b, distance, size), rechecking all pairs."""
    clusters, merges = dict(clusters), []
    while len(clusters) > 1:
        centroids = {
            cluster_id: centroid(points) for cluster_id, points in clusters.items()
        }
        distance, a, b = min(
            (round(math.dist(centroids[a], centroids[b]), 9), a, b)
            for a, b in itertools.combinations(sorted(clusters), 2)
        )
        clusters[a] = clusters[a] + clusters.pop(b)
        merges.append((len(merges) + 1, a, b, distance, len(clusters[a])))
    return merges


def cut_tree(points: dict[int, list], k: int) -> dict[int, int]:
    """Cut the dendrogram at `k` clusters and return each point's cluster label."""
    labels = {point_id: point_id for point_id in points}
    merges = linkage({point_id: [point] for point_id, point in points.items()})
    for _, a, b, _, _ in merges[: max(0, len(points) - k)]:
        labels = {
            point_id: a if cluster == b else cluster
            for point_id, cluster in labels.items()
        }
    return labels


def cut_tree_without_ties(points: np.ndarray, k: int) -> list[int]:
    """Compute `cut_tree` for thousands of points by tracking each cluster's nearest neighbor."""
    centroids = points.T.copy()
    sizes = np.ones(len(points))
    labels = np.arange(len(points))
    nearest = np.zeros(len(points), int)
    min_sq_dists = np.zeros(len(points))

    def update_nearest(cluster: int) -> np.ndarray:
        sq_dists = ((centroids - centroids[:, [cluster]]) ** 2).sum(axis=0)
        sq_dists[cluster] = np.inf
        nearest[cluster], min_sq_dists[cluster] = sq_dists.argmin(), sq_dists.min()
        return sq_dists

    for cluster in range(len(points)):
        update_nearest(cluster)
    for _ in range(len(points) - k):
        a, b = sorted((min_sq_dists.argmin(), nearest[min_sq_dists.argmin()]))
        labels[labels == b] = a
        centroids[:, a], centroids[:, b] = points[labels == a].mean(axis=0), np.inf
        sizes[b], min_sq_dists[b] = 0, np.inf
        for cluster in np.flatnonzero(((nearest == a) | (nearest == b)) & (sizes > 0)):
            update_nearest(cluster)
        sq_dists = update_nearest(a)
        nearest[sq_dists < min_sq_dists] = a
        np.minimum(min_sq_dists, sq_dists, out=min_sq_dists)
    return labels.tolist()


def shortest_paths(edges: Iterable[Edge], source: int) -> dict[int, tuple[int, int]]:
    """Return (hops, number of shortest paths) for each vertex reachable from `source`."""
    neighbors = defaultdict(list)
    for a, b in edges:
        neighbors[a].append(b)
        neighbors[b].append(a)
    visited, frontier, hops = {}, {source: 1}, 0
    while frontier:
        visited.update({vertex: (hops, n) for vertex, n in frontier.items()})
        next_frontier = Counter()
        for vertex, n in frontier.items():
            next_frontier.update(
                {
                    neighbor: n
                    for neighbor in neighbors[vertex]
                    if neighbor not in visited
                }
            )
        frontier, hops = next_frontier, hops + 1
    return visited


def components(vertices: Iterable[int], edges: list[Edge]) -> dict[int, int]:
    """Label each vertex with the smallest vertex id in its connected component."""
    labels = {}
    for vertex in sorted(vertices):
        if vertex not in labels:
            labels.update(dict.fromkeys(shortest_paths(edges, vertex), vertex))
    return labels


def betweenness(edges: list[Edge]) -> dict[Edge, float]:
    """Compute edge betweenness: each edge's share of shortest paths, summed over vertex pairs."""
    paths = {vertex: shortest_paths(edges, vertex) for edge in edges for vertex in edge}
    scores = dict.fromkeys(edges, Fraction(0))
    for s, t in itertools.combinations(paths, 2):
        if t not in paths[s]:
            continue
        for edge in edges:
            for u, v in (edge, edge[::-1]):
                if (
                    u in paths[s]
                    and paths[s][u][0] + 1 + paths[t][v][0] == paths[s][t][0]
                ):
                    scores[edge] += Fraction(
                        paths[s][u][1] * paths[t][v][1], paths[s][t][1]
                    )
    return {edge: float(score) for edge, score in scores.items()}


def modularity(
    edges: list[Edge], labels: dict[int, int], m: int | None = None
) -> Fraction:
    """Return the exact modularity, or the contribution of `edges` in a graph with `m` edges."""
    m = m or len(edges)
    n_internal = sum(labels[a] == labels[b] for a, b in edges)
    volumes = Counter(labels[vertex] for edge in edges for vertex in edge)
    return Fraction(n_internal, m) - sum(
        Fraction(volume, 2 * m) ** 2 for volume in volumes.values()
    )


def best_cut(vertices: list[int], edges: list[Edge]) -> dict[int, int]:
    """Maximize modularity over all betweenness thresholds; ties favor removing fewer edges."""
    scores = {edge: round(score, 6) for edge, score in betweenness(edges).items()}
    thresholds = [math.inf, *sorted(set(scores.values()), reverse=True)]
    partitions = (
        components(vertices, [e for e in edges if scores[e] < t]) for t in thresholds
    )
    return max(partitions, key=lambda labels: modularity(edges, labels))


def rescored_cut(
    vertices: list[int], edges: list[Edge], threshold_ratio: float
) -> dict[int, int]:
    """Run Girvan-Newman to completion per component and keep its highest-modularity partition."""
    component_ids = components(vertices, edges)
    labels = dict(component_ids)
    for component in {component_ids[a] for a, _ in edges}:
        members = [vertex for vertex in vertices if component_ids[vertex] == component]
        component_edges = remaining = [
            edge for edge in edges if component_ids[edge[0]] == component
        ]
        partitions = []
        while remaining:
            partitions.append(components(members, remaining))
            scores = {
                edge: round(score, 6) for edge, score in betweenness(remaining).items()
            }
            remaining = [
                edge
                for edge in remaining
                if scores[edge] < threshold_ratio * max(scores.values())
            ]
        modularities = [
            modularity(component_edges, partition, len(edges))
            for partition in partitions
        ]
        labels.update(partitions[modularities.index(max(modularities))])
    return labels


def cut_vertices(vertices: list[int], edges: list[Edge]) -> list[tuple]:
    """Per vertex, count the components and disconnected pairs its removal creates, and its bridges."""
    bridges = [
        (a, b) for a, b in edges if b not in shortest_paths(set(edges) - {(a, b)}, a)
    ]
    results = []
    for vertex in vertices:
        reachable = shortest_paths(edges, vertex).keys() - {vertex}
        labels = list(
            components(
                reachable, [edge for edge in edges if vertex not in edge]
            ).values()
        )
        n_disconnected = sum(a != b for a, b in itertools.combinations(labels, 2))
        results.append(
            (
                vertex,
                len(set(labels)),
                n_disconnected,
                sum(vertex in edge for edge in bridges),
            )
        )
    return results


def community_hierarchy(
    vertices: list[int], scores: dict[Edge, float]
) -> list[tuple[tuple, dict]]:
    """Return metrics and labels for each distinct partition by score threshold, coarsest first."""
    edges, partitions = list(scores), {}
    for threshold in [math.inf, *sorted(set(scores.values()), reverse=True)]:
        labels = components(
            vertices, [edge for edge in edges if scores[edge] < threshold]
        )
        partitions.setdefault(len(set(labels.values())), (threshold, labels))
    best_n = max(partitions, key=lambda n: modularity(edges, partitions[n][1]))
    levels = []
    for n, (threshold, labels) in partitions.items():
        removed = [score for score in scores.values() if score >= threshold]
        max_size = max(Counter(labels.values()).values())
        level_modularity = float(modularity(edges, labels))
        metrics = (
            n,
            max_size,
            len(removed),
            min(removed, default=None),
            level_modularity,
            n == best_n,
        )
        levels.append((metrics, labels))
    return levels
