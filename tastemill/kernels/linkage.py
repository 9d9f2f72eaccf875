"""Centroid linkage on one group of clusters, given as `id`, centroid `vector` and `size`."""

import heapq
import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tastemill.kernels.arrow import column_to_numpy, build_keyed_table, column_to_matrix
from tastemill.kernels.graphs import label_components
from tastemill.kernels.regions import split

# Distances are rounded to this many steps per unit before they are compared.
STEPS_PER_UNIT = 1e9

# Sort key for merges: (rounded distance, smaller id, larger id). The lowest is merged first.
MergePriority = tuple[float, int, int]
BEFORE_ALL = (-1.0, 0, 0)
AFTER_ALL = (math.inf, 2**63 - 1, 2**63 - 1)
_PRIORITY = pa.struct(
    {"distance": pa.float64(), "cluster_a": pa.int64(), "cluster_b": pa.int64()}
)

# Target number of centroids per leaf of the index, and maximum number of neighbors per search.
_LEAF_POINTS, _MOST_PARTNERS = 96, 16
# Rebuild the index when the fraction of its centroids that remain drops below this.
_REBUILD_BELOW = 0.5


class Merge(NamedTuple):
    """A merge of cluster `b` into cluster `a`, which has the smaller id and keeps it."""

    distance: float
    a: int
    b: int
    size: int
    centroid: list[float]


class _CentroidIndex:
    """A k-d tree of centroids. A search scans the leaves whose bounding boxes are in its radius.

    A search returns (rounded distance, neighbor index) pairs, farthest first, and never omits a
    neighbor nearer than one it returns. If more may lie within `reach`, a sentinel entry with
    index -1 gives a lower bound on their distance.

    A centroid that moves keeps its slot, and its leaf's bounding box expands to cover it. A removed
    centroid's slot holds NaN, which fails every comparison, until the tree is rebuilt.
    """

    def __init__(self, points: np.ndarray, reach: float) -> None:
        self._reach = _tie_upper_bound(reach)
        # Scale the expected distance by this factor to search four times the volume.
        self._widening = 4 ** (1 / points.shape[1])
        self._build(np.arange(len(points)), points)

    def _build(self, indices: np.ndarray, points: np.ndarray) -> None:
        parts = split(points, np.ones(len(points)), -(-len(points) // _LEAF_POINTS))[2]
        leaf_size = min(max(map(len, parts)), 3 * _LEAF_POINTS // 2)
        leaves = [
            part[start : start + leaf_size]
            for part in parts
            for start in range(0, len(part), leaf_size)
        ]
        self._numbers = np.full((len(leaves), leaf_size), -1)
        self._values = np.full((points.shape[1], len(leaves), leaf_size), np.nan)
        for leaf, members in enumerate(leaves):
            self._numbers[leaf, : len(members)] = indices[members]
            self._values[:, leaf, : len(members)] = points[members].T
        self._low, self._high = np.fmin.reduce(self._values, 2), np.fmax.reduce(
            self._values, 2
        )
        is_occupied = self._numbers >= 0
        self._slots = dict(
            zip(self._numbers[is_occupied].tolist(), np.argwhere(is_occupied).tolist())
        )
        self._n_built = len(points)

    def first_partners(self) -> Iterator[tuple[int, list[tuple[float, int]]]]:
        """Yield each centroid's index and initial neighbors, batching the search by leaf."""
        for leaf, indices in enumerate(self._numbers):
            leaf_points = self._values[:, leaf, indices >= 0]
            leaf_sq_distances = _squared_norms(
                leaf_points[:, :, None] - leaf_points[:, None]
            )
            np.fill_diagonal(leaf_sq_distances, np.inf)
            radius = self._radius(math.sqrt(np.median(leaf_sq_distances.min(axis=1))))
            box = self._low[:, [leaf]], self._high[:, [leaf]]
            candidates, candidate_indices = self._near_box(*box, radius)
            in_radius = (
                _squared_norms(candidates.clip(*box) - candidates) <= radius * radius
            )
            candidates, candidate_indices = (
                candidates.compress(in_radius, axis=1),
                candidate_indices[in_radius],
            )
            sq_distances = sum(
                np.square(a[:, None] - b) for a, b in zip(leaf_points, candidates)
            )
            for index, row in zip(indices.tolist(), sq_distances):
                yield index, self._listed(index, row, candidate_indices, radius)

    def partners(
        self, index: int, expected_distance: float = 0.0
    ) -> list[tuple[float, int]]:
        """Return one centroid's neighbors, searching slightly beyond `expected_distance`, which
        defaults to the distance to the nearest centroid in the same leaf."""
        leaf, slot = self._slots[index]
        point = self._values[:, leaf, slot : slot + 1]
        if not expected_distance:
            sq_distances = _squared_norms(self._values[:, leaf] - point)
            sq_distances[slot] = np.inf
            expected_distance = math.sqrt(np.fmin.reduce(sq_distances))
        radius = self._radius(expected_distance)
        candidates, candidate_indices = self._near_box(point, point, radius)
        return self._listed(
            index, _squared_norms(candidates - point), candidate_indices, radius
        )

    def _radius(self, expected_distance: float) -> float:
        return min(
            _tie_upper_bound(_tie_upper_bound(expected_distance)) * self._widening,
            self._reach,
        )

    def _near_box(
        self, low: np.ndarray, high: np.ndarray, radius: float
    ) -> list[np.ndarray]:
        gaps = np.maximum(np.maximum(self._low - high, low - self._high), 0)
        (nearby_leaves,) = (_squared_norms(gaps) <= radius * radius).nonzero()
        return [
            self._values.take(nearby_leaves, 1).reshape(len(low), -1),
            self._numbers[nearby_leaves].ravel(),
        ]

    def _listed(
        self,
        index: int,
        sq_distances: np.ndarray,
        candidate_indices: np.ndarray,
        radius: float,
    ) -> list[tuple[float, int]]:
        (in_radius,) = (sq_distances <= radius * radius).nonzero()
        distances = (
            np.rint(np.sqrt(sq_distances[in_radius]) * STEPS_PER_UNIT) / STEPS_PER_UNIT
        )
        candidate_indices, cutoff = (
            candidate_indices[in_radius],
            radius * (1 - 1e-12) - 1 / STEPS_PER_UNIT,
        )
        if is_truncated := len(candidate_indices) > _MOST_PARTNERS:
            nearest = np.lexsort((candidate_indices, distances))[:_MOST_PARTNERS]
            distances, candidate_indices = (
                distances[nearest],
                candidate_indices[nearest],
            )
        neighbors = [
            entry
            for entry in zip(distances.tolist(), candidate_indices.tolist())
            if entry[1] != index
        ]
        if radius < self._reach:
            neighbors = [entry for entry in neighbors if entry[0] < cutoff]
        neighbors.sort(reverse=True)
        if is_truncated and neighbors:
            return [(neighbors[0][0], -1), *neighbors]
        return [(cutoff, -1), *neighbors] if radius < self._reach else neighbors

    def absorb(self, target: int, source: int, share: float) -> list[float]:
        """Merge centroid `source` into `target` with weight `share` and return the new centroid."""
        (leaf, slot), (source_leaf, source_slot) = self._slots[target], self._slots.pop(
            source
        )
        point = self._values[:, leaf, slot]
        source_point = self._values[:, source_leaf, source_slot]
        point += (source_point - point) * share
        source_point.fill(np.nan)
        if leaf != source_leaf:
            np.minimum(self._low[:, leaf], point, out=self._low[:, leaf])
            np.maximum(self._high[:, leaf], point, out=self._high[:, leaf])
        if len(self._numbers) > 1 and len(self._slots) < _REBUILD_BELOW * self._n_built:
            leaves, slots = np.array(list(self._slots.values())).T
            self._build(self._numbers[leaves, slots], self._values[:, leaves, slots].T)
        return point.tolist()


def _squared_norms(gaps: np.ndarray) -> np.ndarray:
    return np.add.reduce(gaps * gaps)


def _tie_upper_bound(distance: float) -> float:
    """Return an upper bound on the distances that round to the same value as `distance`."""
    return distance * (1 + 1e-12) + 1 / STEPS_PER_UNIT


def merges(group: pa.Table, reach: float = math.inf) -> Iterator[Merge]:
    """Merge the two nearest centroids while any are within `reach`; ties go to the smallest ids.

    Each cluster finds its nearest neighbors once, when it is created, and enqueues the nearest. For
    any two clusters, the newer one's search covered the older one, so the head of the queue is the
    next merge unless it is stale. If the neighbor has changed, the cluster enqueues its next one,
    and searches again only when the merges reach the end of its list. Memory is linear in the
    group size.
    """
    group = group.sort_by("id")
    ids = column_to_numpy(group, "id").tolist()
    sizes = column_to_numpy(group, "size").tolist()
    centroids = _CentroidIndex(column_to_matrix(group, "vector"), reach)
    queue = []
    n_merges = 0
    # The merge count at each cluster's last update. The sentinel entry at -1 is never updated.
    updated_at = [0] * (len(ids) + 1)

    def enqueue(
        cluster: int, neighbors: list[tuple[float, int]], searched_at: int
    ) -> None:
        while neighbors and updated_at[neighbors[-1][1]] > searched_at:
            neighbors.pop()
        if neighbors and neighbors[-1][0] <= reach:
            distance, neighbor = neighbors.pop()
            a, b = (cluster, neighbor) if cluster < neighbor else (neighbor, cluster)
            heapq.heappush(queue, (distance, a, b, cluster, searched_at, neighbors))

    for cluster, neighbors in centroids.first_partners():
        enqueue(cluster, neighbors, 0)
    while queue and n_merges < len(ids) - 1:
        distance, a, b, cluster, searched_at, neighbors = heapq.heappop(queue)
        if updated_at[cluster] > searched_at:
            continue
        if a < 0:
            enqueue(cluster, centroids.partners(cluster), n_merges)
        elif updated_at[a] > searched_at or updated_at[b] > searched_at:
            enqueue(cluster, neighbors, searched_at)
        else:
            updated_at[a] = updated_at[b] = n_merges = n_merges + 1
            sizes[a] += sizes[b]
            centroid = centroids.absorb(a, b, sizes[b] / sizes[a])
            yield Merge(distance, ids[a], ids[b], sizes[a], centroid)
            enqueue(a, centroids.partners(a, distance), n_merges)


def merge_table(
    keys: Sequence[str], group: pa.Table, reach: float = math.inf
) -> pa.Table:
    """Return the group's merges as rows, numbered from 1, until a distance would exceed `reach`."""
    history = list(merges(group, reach))
    return build_keyed_table(
        group,
        keys,
        merge_no=np.arange(1, len(history) + 1),
        cluster_a=pa.array([merge.a for merge in history], pa.int64()),
        cluster_b=pa.array([merge.b for merge in history], pa.int64()),
        distance=pa.array([merge.distance for merge in history], pa.float64()),
        merged_size=pa.array([merge.size for merge in history], pa.int64()),
    )


def cut_table(counts: Sequence[int], group: pa.Table) -> pa.Table:
    """Cut the dendrogram at each `k` in `counts`; return the rows once per k with `cluster_id`."""
    group = group.sort_by("id")
    ids = column_to_numpy(group, "id")
    history = merge_table([], group)
    cuts = []
    for k in counts:
        applied = history[: max(0, len(ids) - k)]
        roots = _find_roots(
            ids,
            column_to_numpy(applied, "cluster_a"),
            column_to_numpy(applied, "cluster_b"),
        )
        cut = group.append_column("k", pa.array(np.full(len(ids), k, np.int32)))
        cuts.append(cut.append_column("cluster_id", pa.array(ids[roots])))
    return pa.concat_tables(cuts).combine_chunks()


def node_table(
    keys: Sequence[str],
    horizon: MergePriority,
    max_leaves: int,
    least_share: float,
    group: pa.Table,
) -> pa.Table:
    """Merge a region's clusters up to the priority `horizon` and return every dendrogram node.

    A merge's watermark is the running maximum of the priorities, since one merge can enable a nearer
    one. Each node has an `id`, `vector` and `size`, its final root (`tree`), the watermarks at which
    it is created (`born`) and merged (`dies`), and the highest priority during its lifetime
    (`peak`). Nodes created here also have the `merge_no` and `priority` of their merge.

    Merging ends early, at the watermark `stop`, once a tree would exceed `max_leaves` or only the
    fraction `least_share` of the `n_given` input clusters remains.
    """
    group = group.sort_by("id")
    ids = column_to_numpy(group, "id")
    nodes = [[BEFORE_ALL, AFTER_ALL, AFTER_ALL] for _ in ids]
    node_by_id = {cluster_id: index for index, cluster_id in enumerate(ids.tolist())}
    n_leaves = dict.fromkeys(node_by_id, 1)
    history = []
    watermark = BEFORE_ALL
    stop = horizon
    for merge in merges(group, horizon[0]):
        n_leaves[merge.a] += n_leaves.pop(merge.b)
        if merge[:3] > watermark:
            limit_reached = n_leaves[merge.a] > max_leaves or len(
                n_leaves
            ) < least_share * len(ids)
            if merge[:3] >= horizon or (history and limit_reached):
                stop = min(horizon, merge[:3])
                break
            watermark = merge[:3]
        history.append(merge)
        for index in (node_by_id[merge.a], node_by_id[merge.b]):
            peak_candidates = (
                history[index - len(ids) + 1 :]
                if nodes[index][0] == watermark
                else [watermark]
            )
            nodes[index][1:] = watermark, max(peak_candidates)[:3]
        node_by_id[merge.a] = len(nodes)
        nodes.append([watermark, AFTER_ALL, AFTER_ALL])

    a, b, sizes = np.array([merge[1:4] for merge in history], np.int64).reshape(-1, 3).T
    node_ids = np.append(ids, a)
    root_ids = ids[_find_roots(ids, a, b)]
    vectors = group["vector"].to_pylist() + [merge.centroid for merge in history]
    created_at, merged_at, peak = (
        pa.array(priorities, _PRIORITY) for priorities in zip(*nodes)
    )
    return build_keyed_table(
        group,
        keys,
        id=node_ids,
        vector=pa.array(vectors, pa.list_(pa.float64())),
        size=np.append(column_to_numpy(group, "size"), sizes),
        tree=root_ids[np.searchsorted(ids, node_ids)],
        born=created_at,
        dies=merged_at,
        peak=peak,
        merge_no=(np.arange(len(node_ids)) - len(ids) + 1).clip(0),
        priority=pa.array(
            [None] * len(ids) + [merge[:3] for merge in history], _PRIORITY
        ),
        stop=pa.repeat(pa.scalar(stop, _PRIORITY), len(node_ids)),
        n_given=np.full(len(node_ids), len(ids)),
    )


def _find_roots(ids: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the index of each id's root in the sorted `ids`, after merging each `b` into `a`."""
    return label_components(len(ids), np.searchsorted(ids, a), np.searchsorted(ids, b))
