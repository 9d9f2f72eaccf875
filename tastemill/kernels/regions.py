"""Partition points into regions of equal weight with a k-d tree (Bentley, 1975)."""

import math

import numpy as np
import pyarrow as pa

from tastemill.kernels.arrow import column_to_numpy, build_keyed_table, column_to_matrix


def split(
    points: np.ndarray, weights: np.ndarray, n_leaves: int
) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Return each node's split axis and threshold, and the indices of the points in each leaf.

    The root is node 1, and points above the threshold of node i go to node 2i + 1. Each node is
    split along the axis with the widest trimmed range. A node that is not split has an infinite
    threshold.
    """
    n_nodes = 1 << (n_leaves - 1).bit_length()
    axes = np.zeros(n_nodes, np.int32)
    thresholds = np.full(n_nodes, math.inf)
    leaves = []
    queue = [(1, np.arange(len(points)), n_leaves)]
    for node, members, n_parts in queue:
        node_points = points[members]
        if n_parts == 1 or (node_points == node_points[0]).all():
            leaves.append(members)
            continue
        sorted_coords = np.sort(node_points, axis=0) / 2
        spreads = (
            sorted_coords[-1 - len(node_points) // 8]
            - sorted_coords[len(node_points) // 8]
        )
        axes[node] = np.lexsort(((node_points != node_points[0]).any(axis=0), spreads))[
            -1
        ]
        values, value_indices = np.unique(
            node_points[:, axes[node]], return_inverse=True
        )
        cum_weights = np.bincount(value_indices, weights[members]).cumsum()
        split_index = np.abs(
            cum_weights[:-1] - cum_weights[-1] * (n_parts // 2) / n_parts
        ).argmin()
        thresholds[node] = values[split_index]
        queue.append((2 * node, members[value_indices <= split_index], n_parts // 2))
        queue.append(
            (2 * node + 1, members[value_indices > split_index], n_parts - n_parts // 2)
        )
    return axes, thresholds, leaves


def tree_table(sample: pa.Table) -> pa.Table:
    """Return one row with the `axes` and `cuts` that split a `region`'s sample into `n_parts`."""
    n_parts = sample["n_parts"][0].as_py()
    axes, thresholds, _ = split(
        column_to_matrix(sample, "place"), column_to_numpy(sample, "load"), n_parts
    )
    return build_keyed_table(
        sample, ["region"], axes=pa.array([axes]), cuts=pa.array([thresholds])
    )
