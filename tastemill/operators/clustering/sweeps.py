"""One exact pass of centroid-linkage merges, distributed over tasks of bounded size.

The clusters are partitioned into regions, and each region is merged independently. This yields
small merge trees, some of which are wrong near region boundaries. Two trees conflict if each has a
node that exists at the same merge step, and those nodes would have merged with each other before
either one's recorded merge. Without conflicts the trees are exactly those of the sequential
algorithm, which only ever compares pairs.

Each further sweep repartitions only the trees near conflicts, colocating both sides of a conflict,
and merges them again. Trees move as a whole, so regions never overlap and need no halo. The sweeps
terminate because the sequential algorithm's list of priorities is the lexicographic minimum, and
merging a conflicting region again lowers the current list.

Only merges before the pass's horizon, a cutoff merge step, are kept. The first sweep sets it to the
step at which the densest region has shrunk enough. It is lowered whenever a tree would grow too large.
"""

import functools
import itertools
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    rint,
    struct,
    when,
    xxhash64,
)

from tastemill.functions.vectors import euclidean_distance
from tastemill.kernels.graphs import component_table
from tastemill.kernels.linkage import (
    AFTER_ALL,
    STEPS_PER_UNIT,
    MergePriority,
    node_table,
)
from tastemill.operators.clustering.regions import assign_balanced_regions
from tastemill.operators.clustering.spatial import GRID_AXES
from tastemill.operators.graph.structure import LABELS_SCHEMA
from tastemill.plans.groups import map_groups, map_slow_groups, build_schema_ddl
from tastemill.plans.limits import LINKAGE_CLUSTERS
from tastemill.plans.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)
from tastemill.plans.skew import fan_out_join, tiled_join

_PRIORITY_TYPE = "struct<distance: double, cluster_a: long, cluster_b: long>"
_NODE_SCHEMA = (
    f"id long, vector array<double>, size long, tree long, born {_PRIORITY_TYPE}, dies {_PRIORITY_TYPE},"
    f" peak {_PRIORITY_TYPE}, merge_no long, priority {_PRIORITY_TYPE}, stop {_PRIORITY_TYPE}"
)

# Strict upper bound on the rounding error of a distance.
_ROUNDING_MARGIN = 2 / STEPS_PER_UNIT
# Distances are capped at this value so that cell sizes stay finite.
_MAX_DISTANCE = 1e300
# Fraction of the densest region's clusters that remain at the horizon.
_REMAINING_FRACTION = 1 / 8
# Maximum number of clusters that one pass merges into a single cluster.
_MAX_LEAVES = 256
# Minimum radius around a conflict in which trees are merged again, in units of the horizon distance.
_MIN_RADIUS = 1.5


@dataclass(frozen=True)
class Pass:
    """The `nodes` of conflict-free trees in `node_table` format, each with the `region` that
    produced it. The pass took `n_sweeps`, and no task had more than `largest_task` clusters.
    """

    keys: Sequence[str]
    nodes: DataFrame
    horizon: MergePriority
    n_sweeps: int
    largest_task: int

    @classmethod
    def over(cls, clusters: DataFrame, dimensions: int, keys: Sequence[str]) -> "Pass":
        """Run a pass over materialized rows of group keys, `id`, centroid `vector` and `size`."""
        capacity = LINKAGE_CLUSTERS.of(clusters)
        max_leaves = min(_MAX_LEAVES, max(capacity // 4, 2))
        partitioned = assign_balanced_regions(
            clusters.withColumn("load", lit(1)), dimensions, keys, capacity, 0
        )
        region_keys = [*keys, "region"]
        retained = []
        horizon = AFTER_ALL
        largest_task = 0
        for sweep in itertools.count(1):
            remaining_fraction = 0 if retained else _REMAINING_FRACTION
            merged = map_slow_groups(
                partitioned.select(*region_keys, "id", "vector", "size"),
                region_keys,
                functools.partial(
                    node_table, region_keys, horizon, max_leaves, remaining_fraction
                ),
                build_schema_ddl(
                    partitioned, region_keys, _NODE_SCHEMA, "n_given long"
                ),
            ).withColumn("sweep", lit(sweep))
            new_nodes, metrics = materialize_with_metrics(
                merged, stop=F.min("stop"), n=F.max("n_given")
            )
            horizon = tuple(metrics["stop"])
            largest_task = max(largest_task, metrics["n"])
            nodes = functools.reduce(DataFrame.unionByName, retained, new_nodes)
            conflicts, n_conflicts = materialize_with_count(
                _find_conflicts(nodes, sweep, dimensions, keys, horizon)
            )
            if not n_conflicts:
                return cls(keys, nodes, horizon, sweep, largest_task)
            # With few conflicts, widen the radius to fill one task so long conflict chains can resolve.
            span = (capacity * _REMAINING_FRACTION / n_conflicts) ** (
                1 / min(dimensions, GRID_AXES)
            )
            radius = _distance_bound(horizon) * max(_MIN_RADIUS, span / 2)
            trees = materialize(
                _find_trees_near_conflicts(conflicts, nodes, dimensions, keys, radius)
            )
            tree_regions = assign_balanced_regions(
                trees, dimensions, keys, capacity, seed=sweep
            )
            retained = [materialize(nodes.join(trees, "tree", "left_anti"))]
            leaves = nodes.filter("merge_no = 0").drop("region")
            partitioned = leaves.join(tree_regions.select("tree", "region"), "tree")

    def clusters(self) -> DataFrame:
        """Return the clusters that exist at the horizon."""
        horizon = _priority_literal(self.horizon)
        active = self.nodes.filter((col("born") < horizon) & (horizon <= col("dies")))
        return active.select(*self.keys, "vector", "id", "size")

    def merges(self) -> DataFrame:
        """Return the merges before the horizon; sort by `turn`, then `merge_no`, for merge order."""
        merge_nodes = self.nodes.filter(
            (col("merge_no") > 0) & (col("born") < _priority_literal(self.horizon))
        )
        renamed_cols = col("born").alias("turn"), col("size").alias("merged_size")
        return merge_nodes.select(
            *self.keys, "region", "merge_no", "priority.*", *renamed_cols
        )

    def labels(self) -> DataFrame:
        """Map each merged cluster's `id` to the `label` of the cluster that now contains it."""
        edges = self.merges().selectExpr(
            "region", "cluster_a AS src", "cluster_b AS dst"
        )
        return map_groups(edges, ["region"], component_table, LABELS_SCHEMA)


def _priority_literal(priority: MergePriority) -> Column:
    return struct(*map(lit, priority)).cast(_PRIORITY_TYPE)


def _distance_bound(priority: MergePriority) -> float:
    """Return a positive, finite upper bound on the priority's unrounded distance."""
    return min(priority[0] + _ROUNDING_MARGIN, _MAX_DISTANCE)


def _explode_to_cells(
    df: DataFrame, dimensions: int, cell_size: float, radius: Column | float
) -> DataFrame:
    """Emit one row per grid `cell` within `radius` (in cell widths, at most 0.5) of each vector."""
    cell_cols = [f"_cell_{i}" for i in range(min(dimensions, GRID_AXES))]
    for i, cell_col in enumerate(cell_cols):
        bounds = [
            rint(col("vector")[i] / cell_size + shift) + 0.0
            for shift in (-radius, radius)
        ]
        df = df.withColumn(cell_col, explode(array_distinct(array(*bounds))))
    return df.withColumn("cell", xxhash64(*cell_cols)).drop(*cell_cols)


def _find_conflicts(
    nodes: DataFrame,
    sweep: int,
    dimensions: int,
    keys: Sequence[str],
    horizon: MergePriority,
) -> DataFrame:
    """Find each conflicting `tree`, with the location of its earliest conflict as `site`.

    A node can only conflict with one closer than its `peak` distance, so each is replicated to the
    grid cells within half that distance, and both reach the cell at their midpoint. One side of every
    conflict comes from this `sweep`, so only cells that one of its regions shares with another region
    are searched. One side also lies outside the cell's `host`, the region with the most rows in that
    cell, so only non-host rows are used as the probe side of the join.
    """
    cell_size = 2 * _distance_bound(horizon)
    axes = range(min(dimensions, GRID_AXES))
    radius = least((col("peak.distance") + _ROUNDING_MARGIN) / cell_size / 2, lit(0.25))
    node_cells = _explode_to_cells(
        nodes.filter(col("born") < _priority_literal(horizon)),
        dimensions,
        cell_size,
        radius,
    )

    cell_keys = [*keys, "cell"]
    region_counts = node_cells.groupBy(*cell_keys, "region", "sweep").count()
    needs_search = ((count("*") > 1) & (F.max("sweep") == sweep)).alias("is_open")
    host = max_by("region", struct("count", "region")).alias("host")
    shared_cells = materialize(
        region_counts.groupBy(*cell_keys).agg(needs_search, host).filter("is_open")
    )
    candidates = node_cells.join(shared_cells, cell_keys)

    def select_side(df: DataFrame, alias: str) -> DataFrame:
        node = struct("id", "vector", "tree", "born", "dies", "peak").alias(alias)
        scalar_exprs = [f"vector[{i}] AS {alias}{i}" for i in axes]
        scalar_exprs += [
            f"region AS region_{alias}",
            f"least(peak.distance, {cell_size / 2}D) AS reach_{alias}",
        ]
        return df.select(*cell_keys, *map(expr, scalar_exprs), node)

    join_fn = fan_out_join if dimensions <= GRID_AXES else tiled_join
    # Prefilter on scalar columns, which rejects nearly all pairs in a cell before any struct is read.
    squared_dist = " + ".join(f"(p{i} - q{i}) * (p{i} - q{i})" for i in axes)
    is_near = f"least(sqrt({squared_dist}), {_MAX_DISTANCE}) <= least(reach_p, reach_q) * 1.001 + {_ROUNDING_MARGIN}"
    p, q = col("p"), col("q")
    quantized_dist = rint(
        euclidean_distance(p.vector, q.vector, dimensions) * STEPS_PER_UNIT
    )
    ordered_ids = least(p.id, q.id), greatest(p.id, q.id)
    priority = struct(quantized_dist / STEPS_PER_UNIT, *ordered_ids).cast(
        _PRIORITY_TYPE
    )
    conflict_order = struct(greatest(priority, p.born, q.born), priority)
    lifetimes_overlap = (p.born < q.dies) & (q.born < p.dies)
    merges_earlier = priority < least(p.peak, q.peak, _priority_literal(horizon))
    return (
        join_fn(
            select_side(candidates.filter("region != host"), "p"),
            select_side(candidates, "q"),
            cell_keys,
        )
        .filter(f"region_p != region_q AND {is_near}")
        # As a filter, this expensive predicate would be pushed into the join and run on every pair.
        .withColumn(
            "tree",
            explode(when(lifetimes_overlap & merges_earlier, array(p.tree, q.tree))),
        )
        .groupBy(*keys, "tree")
        .agg(
            min_by(
                when(p.id < q.id, p.vector).otherwise(q.vector), conflict_order
            ).alias("site")
        )
    )


def _find_trees_near_conflicts(
    conflicts: DataFrame,
    nodes: DataFrame,
    dimensions: int,
    keys: Sequence[str],
    radius: float,
) -> DataFrame:
    """Find the trees within about `radius` of a conflict, as points whose `load` is the leaf count.
    A conflicting tree is located at its conflict `site`, and any other at the mean of its leaves.
    """
    centroid = array(*[avg(col("vector")[i]) for i in range(dimensions)])
    trees = (
        nodes.filter("merge_no = 0")
        .groupBy(*keys, "tree")
        .agg(count("*").alias("load"), centroid.alias("vector"))
        .join(conflicts, [*keys, "tree"], "left")
        .withColumns({"id": col("tree"), "vector": coalesce("site", "vector")})
    )
    conflict_cells = _explode_to_cells(
        conflicts.withColumnRenamed("site", "vector"), dimensions, radius, 0.49
    )
    return _explode_to_cells(trees, dimensions, radius, 0).join(
        conflict_cells, [*keys, "cell"], "left_semi"
    )
