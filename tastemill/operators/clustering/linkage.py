"""Exact centroid-linkage hierarchical clustering, over a whole table or per group.

Starting from singleton clusters, the two clusters with the nearest centroids are merged repeatedly.
Distances are compared after rounding, ties are broken by smallest id, and a cluster's id is its
minimum member id. Points are rows with a unique `id`, a `vector` of finite numbers and an optional
`size` if they represent several points. Group keys must not be null.

A small group is clustered in a single task. A large one is first shrunk by a `Reduction`, which
performs the same merges in parallel across tasks.
"""

import functools
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from tastemill.operators.clustering.reduction import (
    MERGE_COLUMNS,
    MERGE_ORDER,
    Reduction,
    cut_in_tasks,
    merge_in_tasks,
)
from tastemill.operators.graph.structure import Components
from tastemill.plans.limits import LINKAGE_CLUSTERS
from tastemill.plans.ordering import with_group_position
from tastemill.plans.scratch import materialize
from tastemill.plans.skew import find_oversized_groups


def compute_merge_history(
    points_df: DataFrame, dimensions: int, by: Sequence[str] = ()
) -> DataFrame:
    """Compute each group's full dendrogram. Merge distances are not necessarily monotonic.

    Output rows have `merge_no`, `cluster_a` < `cluster_b`, their `distance` and the `merged_size`.
    """
    small_df, large_df, keys = _split_by_group_size(points_df, by)
    output_cols = [*by, "merge_no", *MERGE_COLUMNS]
    history_df = merge_in_tasks(
        small_df.select(*keys, "id", "vector", "size"), keys
    ).select(*output_cols)
    if large_df is None:
        return history_df
    return history_df.union(
        _collect_merge_history(Reduction.of(large_df, dimensions, keys)).select(
            *output_cols
        )
    )


def cluster_by_group(
    points_df: DataFrame, dimensions: int, by: Sequence[str], k_values: Sequence[int]
) -> DataFrame:
    """Return one row per point and `k` in `k_values`, with its `cluster_id` when k clusters remain.

    In a group of k or fewer points, every point is its own cluster.
    """
    if min(k_values) < 1:
        raise ValueError("the number of clusters must be at least 1")
    small_df, large_df, keys = _split_by_group_size(points_df, by)
    members_df = cut_in_tasks(small_df, keys, k_values)
    if large_df is not None:
        reduction = Reduction.of(large_df, dimensions, keys)
        if max(k_values) <= reduction.fewest_clusters():
            members_df = members_df.unionByName(reduction.cuts(k_values))
        else:
            history_df = _collect_merge_history(reduction)
            cut_dfs = [_cut_dendrogram(large_df, history_df, k) for k in k_values]
            members_df = functools.reduce(DataFrame.unionByName, cut_dfs, members_df)
    return members_df.select(*points_df.columns, "k", "cluster_id")


def cluster_all_points(points_df: DataFrame, dimensions: int, k: int) -> DataFrame:
    """Merge all points into `k` clusters and add each point's `cluster_id`."""
    return cluster_by_group(points_df, dimensions, [], [k]).drop("k")


def _split_by_group_size(
    points_df: DataFrame, by: Sequence[str]
) -> tuple[DataFrame, DataFrame | None, list[str]]:
    """Return the points of groups that fit in one task, those of oversized groups (or None), and
    the group keys. `size` defaults to 1. Without keys, all points form one group."""
    if "size" not in points_df.columns:
        points_df = points_df.withColumn("size", lit(1).cast("long"))
    keys = list(by) or ["_all"]
    if not by:
        points_df = materialize(points_df.withColumn("_all", lit(True)))
    oversized_df = find_oversized_groups(
        points_df, keys, LINKAGE_CLUSTERS.of(points_df)
    )
    if oversized_df is None:
        return points_df, None, keys
    return (
        points_df.join(oversized_df, keys, "left_anti"),
        points_df.join(oversized_df, keys, "left_semi"),
        keys,
    )


def _collect_merge_history(reduction: Reduction) -> DataFrame:
    """Materialize all merges with their `merge_no` and their group's `n_merges`."""
    merges_df = reduction.all_merges()
    numbered_df = with_group_position(
        merges_df, reduction.keys, MERGE_ORDER, "place", "n_merges"
    )
    return materialize(
        numbered_df.drop(*MERGE_ORDER).withColumnRenamed("place", "merge_no")
    )


def _cut_dendrogram(points_df: DataFrame, history_df: DataFrame, k: int) -> DataFrame:
    """Add `k` and the `cluster_id` obtained by applying all but each group's last `k` - 1 merges."""
    applied_merges_df = history_df.filter(col("merge_no") + (k - 1) <= col("n_merges"))
    labels_df = Components.of(
        applied_merges_df.select("cluster_a", "cluster_b").toDF("src", "dst")
    ).labels
    labeled_df = points_df.join(labels_df.toDF("id", "_root"), "id", "left")
    cluster_cols = {"k": lit(k), "cluster_id": coalesce("_root", "id")}
    return labeled_df.withColumns(cluster_cols).drop("_root")
