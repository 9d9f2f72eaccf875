"""Shortest paths and connectivity in one component or block, given as a `src`/`dst` edge list."""

import itertools
from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from tastemill.kernels.arrow import column_to_numpy, build_keyed_table
from tastemill.kernels.hashing import xxhash64

# Maximum total number of arcs visited by the searches for one chunk of sources.
_CHUNK_ARCS = 1 << 20

# Number of multiplications in a matrix product that cost about as much as traversing one arc.
_PRODUCTS_PER_ARC = 200

# Maximum vertex count for which a few dense square matrices fit in any task's memory.
_MATRIX_VERTICES = 1_024


def index_edges(group: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted vertex ids, and each edge's endpoints as indices into them."""
    ids, endpoints = np.unique(
        [column_to_numpy(group, "src"), column_to_numpy(group, "dst")],
        return_inverse=True,
    )
    return ids, *endpoints.reshape(2, -1)


def label_components(n_vertices: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each vertex with the smallest vertex in its connected component."""
    root = np.arange(n_vertices)
    while (root[src] != root[dst]).any():
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root[root] != root).any():
            root = root[root]
    return root


class CsrGraph:
    """A compressed sparse row (CSR) graph for breadth-first search from many sources at once. Each
    edge counts as `multiplicity` parallel edges."""

    def __init__(
        self,
        n_vertices: int,
        src: np.ndarray,
        dst: np.ndarray,
        multiplicity: np.ndarray | int = 1,
    ) -> None:
        self._strands = multiplicity if np.any(multiplicity != 1) else None
        tails = np.concatenate([src, dst])
        order = tails.argsort(kind="stable")
        self.n_vertices = n_vertices
        self.n_edges = len(src)
        self.degrees = np.bincount(tails, minlength=n_vertices)
        self._ends = self.degrees.cumsum()
        self._heads = np.concatenate([dst, src])[order]
        self._edges = order % max(1, self.n_edges)

    def search(self, sources: np.ndarray) -> tuple[np.ndarray, np.ndarray, list]:
        """Return hop and shortest-path counts by slot (source index * n_vertices + vertex), and for
        each BFS level the parent slots, child slots and edges of the arcs on shortest paths.
        """
        frontier = np.arange(len(sources)) * self.n_vertices + sources
        hops = np.full(len(sources) * self.n_vertices, -1)
        path_counts = np.zeros(len(hops))
        hops[frontier], path_counts[frontier] = 0, 1.0
        levels = []
        while len(frontier):
            vertices = frontier % self.n_vertices
            degrees = self.degrees[vertices]
            arcs = np.repeat(
                self._ends[vertices] - degrees.cumsum(), degrees
            ) + np.arange(degrees.sum())
            children = np.repeat(frontier - vertices, degrees) + self._heads[arcs]
            unvisited = np.flatnonzero(hops[children] < 0)
            parents = np.repeat(frontier, degrees)[unvisited]
            children = children[unvisited]
            levels.append((parents, children, self._edges[arcs[unvisited]]))
            np.add.at(
                path_counts, children, self._along(path_counts[parents], levels[-1][2])
            )
            # Deduplicate the next frontier without sorting: only one write per slot survives.
            hops[children] = unvisited
            frontier = children[hops[children] == unvisited]
            hops[frontier] = len(levels)
        return hops, path_counts, levels

    def betweenness(
        self,
        sources: np.ndarray,
        weights: np.ndarray | int = 1,
        heights: np.ndarray | int = 0,
    ) -> tuple[np.ndarray, int]:
        """Return the contribution of `sources` to each edge's betweenness (Brandes, 2001), and the
        maximum hop count from any of them. Each vertex pair is weighted by the product of its
        `weights`, and both of its `heights` are added to its hop count.

        Uses linear scaling: on a path with n + 1 edges, the edge i steps from the source is
        credited with i / n and gets the rest from the other end; a one-edge path contributes half.
        Edges next to a source then gain nothing from it being sampled, which greatly reduces the
        variance of sampled estimates (Geisberger, Sanders and Schultes, 2008).
        """
        scores, max_hops = np.zeros(self.n_edges), 0
        chunk_size = max(1, _CHUNK_ARCS // max(2 * self.n_edges, self.n_vertices))
        weights, heights = (
            np.broadcast_to(values, self.n_vertices) for values in (weights, heights)
        )
        for start in range(0, len(sources), chunk_size):
            chunk = sources[start : start + chunk_size]
            hops, path_counts, levels = self.search(chunk)
            pair_weights = np.outer(weights[chunk] * 1.0, weights).ravel()
            dependency = np.zeros(len(path_counts))
            for depth, (parents, children, edges) in reversed(
                list(enumerate(levels[1:], 1))
            ):
                child_flow = pair_weights[children] / depth + dependency[children]
                credit = (
                    self._along(path_counts[parents], edges)
                    / path_counts[children]
                    * child_flow
                )
                np.add.at(dependency, parents, credit)
                np.add.at(scores, edges, credit * depth)
            np.add.at(scores, levels[0][2], pair_weights[levels[0][1]] / 2)
            lengths = hops + np.add.outer(heights[chunk], heights).ravel()
            max_hops = int(lengths.max(where=hops > 0, initial=max_hops))
        return scores, max_hops

    def _along(self, path_counts: np.ndarray, edges: np.ndarray) -> np.ndarray:
        return (
            path_counts if self._strands is None else path_counts * self._strands[edges]
        )


def exact_betweenness(n_vertices: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Compute exact edge betweenness, using matrix products when the graph is small, dense and
    shallow enough for them to be faster, and CSR traversal otherwise."""
    max_hops = _PRODUCTS_PER_ARC * len(src) // n_vertices**2
    if n_vertices <= _MATRIX_VERTICES and max_hops > 1:
        scores = _matrix_betweenness(n_vertices, src, dst, max_hops)
        if scores is not None:
            return scores
    return CsrGraph(n_vertices, src, dst).betweenness(np.arange(n_vertices))[0]


def _matrix_betweenness(
    n_vertices: int, src: np.ndarray, dst: np.ndarray, max_hops: int
) -> np.ndarray | None:
    """Run both passes of Brandes' algorithm from all sources at once, with one row per source and
    one matrix product per hop. Return None if any shortest path has more than `max_hops` edges.
    """
    adjacency = np.bincount(src * n_vertices + dst, minlength=n_vertices**2).reshape(
        n_vertices, -1
    )
    adjacency = (adjacency + adjacency.T).astype(float)
    path_counts = np.eye(n_vertices)
    frontier = adjacency
    levels = []
    while frontier.any():
        if len(levels) == max_hops:
            return None
        levels.append(frontier > 0)
        path_counts += frontier
        if path_counts.all():
            break
        frontier = (frontier @ adjacency) * (path_counts == 0)
    flows = 0.0
    downstream_flow = 0.0
    inverse_counts = 1 / np.maximum(path_counts, 1)
    for parent_level, level in reversed(list(itertools.pairwise(levels))):
        flow_per_path = (inverse_counts + downstream_flow) * level
        flows = flows + (path_counts * parent_level).T @ flow_per_path
        downstream_flow = flow_per_path @ adjacency
    flows = flows + (inverse_counts + downstream_flow) * levels[0]
    return (flows[src, dst] + flows[dst, src]) / 2


def component_table(group: pa.Table) -> pa.Table:
    """Label each vertex `id` in the group's edges with the smallest id in its component."""
    ids, src, dst = index_edges(group)
    return pa.table({"id": ids, "label": ids[label_components(len(ids), src, dst)]})


def hub_distance_table(group: pa.Table) -> pa.Table:
    """Return each vertex's hop and shortest-path counts from the first highest-degree vertex."""
    ids, src, dst = index_edges(group)
    graph = CsrGraph(len(ids), src, dst)
    hub = graph.degrees.argmax(keepdims=True)
    hops, path_counts, _ = graph.search(hub)
    hub_ids = ids[hub].repeat(len(ids))
    return pa.table(
        {
            "id": ids,
            "hub_id": hub_ids,
            "hops": hops.astype(np.int32),
            "n_paths": path_counts,
        }
    )


def betweenness_table(keys: Sequence[str], group: pa.Table) -> pa.Table:
    """Compute edge credits from one shard (`share`) of the `n_sources` lowest-hash vertices."""
    return _build_credit_table(keys, group, group)


def block_credit_table(edges: pa.Table, members: pa.Table) -> pa.Table:
    """Compute `betweenness_table` for one block, given as array columns."""
    vertices = _flatten_list_columns(members, "id", "weight", "height").sort_by("id")
    vertex_attrs = column_to_numpy(vertices, "weight"), column_to_numpy(
        vertices, "height"
    )
    return _build_credit_table(
        ["component"],
        edges,
        _flatten_list_columns(edges, "src", "dst", "strands"),
        *vertex_attrs,
    )


def block_hops_table(edges: pa.Table, members: pa.Table) -> pa.Table:
    """Return each member's hop count from the head vertex of one block, given as array columns."""
    ids, src, dst = index_edges(_flatten_list_columns(edges, "src", "dst"))
    is_head = column_to_numpy(
        _flatten_list_columns(members, "id", "is_head").sort_by("id"), "is_head"
    )
    hops, _, _ = CsrGraph(len(ids), src, dst).search(np.flatnonzero(is_head))
    return build_keyed_table(edges, ["block"], id=ids, hops=hops)


def _flatten_list_columns(table: pa.Table, *names: str) -> pa.Table:
    return pa.table({name: table[name].combine_chunks().flatten() for name in names})


def _build_credit_table(
    keys: Sequence[str], task: pa.Table, edges: pa.Table, *vertex_attrs: np.ndarray
) -> pa.Table:
    edges = edges.sort_by([("src", "ascending"), ("dst", "ascending")])
    ids, src, dst = index_edges(edges)
    multiplicity = (
        column_to_numpy(edges, "strands") if "strands" in edges.column_names else 1
    )
    shard, n_shards, n_sources = (
        task[c][0].as_py() for c in ("share", "n_shares", "n_sources")
    )
    sources = xxhash64(ids).argsort()[shard:n_sources:n_shards]
    scores, max_hops = CsrGraph(len(ids), src, dst, multiplicity).betweenness(
        sources, *vertex_attrs
    )
    credit = scores * (len(ids) / n_sources)
    hops = np.full(len(src), max_hops, np.int32)
    return build_keyed_table(
        task, keys, src=ids[src], dst=ids[dst], credit=credit, hops=hops
    )
