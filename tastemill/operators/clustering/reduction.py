"""Run the initial centroid-linkage merges of large groups in parallel, by spatial region.

Clusters are rows with the group keys, an `id`, a centroid `vector` and a `size`.

Duplicate points are merged first. Each `Pass` then shrinks the groups that are still too large for
one task, performing exactly the merges that the sequential algorithm would.
"""

import functools
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct

from tastemill.kernels.linkage import cut_table, merge_table
from tastemill.operators.clustering.spatial import Sites
from tastemill.operators.clustering.sweeps import Pass
from tastemill.plans.groups import map_groups, build_schema_ddl
from tastemill.plans.limits import LINKAGE_CLUSTERS
from tastemill.plans.ordering import with_running_total
from tastemill.plans.scratch import materialize
from tastemill.plans.skew import find_oversized_groups

MERGE_COLUMNS = ["cluster_a", "cluster_b", "distance", "merged_size"]
# Columns that sort a group's merges into the order in which they occur.
MERGE_ORDER = ["pass", "turn", "merge_no"]

_MERGE_SCHEMA = (
    "merge_no long, cluster_a long, cluster_b long, distance double, merged_size long"
)


def merge_in_tasks(clusters_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the numbered merges of groups that each fit in one task."""
    schema = build_schema_ddl(clusters_df, keys, _MERGE_SCHEMA)
    return map_groups(clusters_df, keys, functools.partial(merge_table, keys), schema)


def cut_in_tasks(
    clusters_df: DataFrame, keys: Sequence[str], k_values: Sequence[int]
) -> DataFrame:
    """Return each row once per `k` with its `cluster_id`, for groups that each fit in one task."""
    schema = build_schema_ddl(
        clusters_df, clusters_df.columns, "k int, cluster_id long"
    )
    return map_groups(clusters_df, keys, functools.partial(cut_table, k_values), schema)


@dataclass(frozen=True)
class Reduction:
    """The initial merges of large groups: `points` are deduplicated into `sites`, then merged in
    successive `passes` until each group's remaining `clusters` fit in one task."""

    keys: list[str]
    points: DataFrame
    sites: DataFrame
    passes: list[Pass]
    clusters: DataFrame

    @classmethod
    def of(cls, points: DataFrame, dimensions: int, keys: list[str]) -> "Reduction":
        """Merge duplicate points, then run passes until every group fits in one task."""
        sites = Sites.of(points, dimensions, keys, size=F.sum("size"))
        clusters_df = sites.rows
        passes = []
        small_dfs = []
        max_clusters = LINKAGE_CLUSTERS.of(clusters_df)
        while (
            oversized_df := find_oversized_groups(clusters_df, keys, max_clusters)
        ) is not None:
            small_dfs.append(clusters_df.join(oversized_df, keys, "left_anti"))
            passes.append(
                Pass.over(
                    clusters_df.join(oversized_df, keys, "left_semi"), dimensions, keys
                )
            )
            clusters_df = passes[-1].clusters()
        remaining_df = functools.reduce(DataFrame.unionByName, small_dfs, clusters_df)
        return cls(keys, points, sites.rows, passes, remaining_df)

    def fewest_clusters(self) -> int:
        """Return the minimum number of remaining clusters across all groups."""
        return self.clusters.groupBy(*self.keys).count().agg(F.min("count")).first()[0]

    def cuts(self, k_values: Sequence[int]) -> DataFrame:
        """Return each point's `cluster_id` for every `k` in `k_values`, up to `fewest_clusters`.

        Only the dendrogram of the remaining clusters is cut. Each cluster's label is propagated to
        the clusters merged into it, so the earlier merges do not need to be sorted.
        """
        final_cuts_df = cut_in_tasks(self.clusters, self.keys, k_values)
        labels_df = materialize(final_cuts_df.select("id", "k", "cluster_id"))
        for merge_pass in reversed(self.passes):
            children_df = (
                merge_pass.labels()
                .filter("id != label")
                .toDF("member", "id")
                .join(labels_df, "id")
            )
            labels_df = labels_df.union(materialize(children_df.drop("id")))
        join_keys = [*self.keys, "vector"]
        site_labels_df = (
            self.sites.select(*join_keys, "id").join(labels_df, "id").drop("id")
        )
        return self.points.join(site_labels_df, join_keys)

    def all_merges(self) -> DataFrame:
        """Materialize the initial merges and all subsequent ones, with the `MERGE_ORDER` columns."""
        duplicate_merges_df = _merge_duplicate_points(
            self.points, self.sites, self.keys
        )
        final_merges_df = merge_in_tasks(self.clusters, self.keys).withColumn(
            "turn", lit(None)
        )
        pass_dfs = [
            merges_df.withColumn("pass", lit(pass_no)).select(
                *self.keys, *MERGE_ORDER, *MERGE_COLUMNS
            )
            for pass_no, merges_df in enumerate(
                [duplicate_merges_df, *map(Pass.merges, self.passes), final_merges_df]
            )
        ]
        return materialize(functools.reduce(DataFrame.union, pass_dfs))


def _merge_priority() -> Column:
    return struct("distance", "cluster_a", "cluster_b")


def _merge_duplicate_points(
    points: DataFrame, sites_df: DataFrame, keys: list[str]
) -> DataFrame:
    """Merge each duplicate into its site's smallest id, in id order. These precede all other merges."""
    site_ids_df = sites_df.select(*keys, "vector", col("id").alias("cluster_a"))
    points = points.select(*keys, "id", "vector", "size")
    assigned_df = points.join(site_ids_df, [*keys, "vector"]).drop("vector")
    running_totals_df = with_running_total(
        assigned_df, ["cluster_a", "id"], "size", "total"
    )
    is_first = col("id") == col("cluster_a")
    offsets_df = running_totals_df.filter(is_first).select(
        "cluster_a", expr("total - size").alias("start")
    )
    return (
        running_totals_df.filter(~is_first)
        .join(materialize(offsets_df), "cluster_a")
        .withColumnRenamed("id", "cluster_b")
        .withColumns({"distance": lit(0.0), "merged_size": expr("total - start")})
        .withColumns({"turn": _merge_priority(), "merge_no": lit(1)})
    )
