"""Approximate nearest neighbors of high-dimensional vectors, using an LSH forest and NN-descent.

Each tree partitions the vectors by their direction from the mean, using a cross-polytope hash
(Andoni et al., 2015), and recursively splits oversized buckets around their own mean. Vectors are
only compared within a leaf, so a tree's cost per vector does not depend on the number of vectors.

A few trees initialize each vector's neighbor list. Each NN-descent step then compares the forward
and reverse neighbors of every vector with one another (Dong, Charikar and Li, 2011), again at a
fixed cost per vector. The search stops once it reaches the target recall on a validation sample,
whose true neighbors come from one exact scan. NN-descent stalls on vectors spread uniformly across
all dimensions, since a neighbor's neighbor is then barely closer than any other vector; in that
case the search falls back to adding trees.
"""

import functools
import itertools
import math

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    ceil,
    col,
    count,
    count_if,
    explode,
    least,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from tastemill.functions.vectors import mean_vector
from tastemill.kernels.linear import (
    cross_polytope_hashes,
    introductions,
    smallest_distances,
)
from tastemill.plans.groups import map_groups, match_in_blocks
from tastemill.plans.limits import BLOCK_VECTORS
from tastemill.plans.ordering import top_k
from tastemill.plans.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)
from tastemill.plans.skew import hash_shard

LEAF_VECTORS = 1_024

_PANEL_VECTORS = 400
_FIRST_TREES = 3
_MOST_AXES = 128
# During the search, neighbor lists hold this multiple of the requested number of neighbors.
_LIST_FACTOR = 3
_CIRCLES_PER_GROUP = 512
# NN-descent continues while each step reduces the miss rate below this fraction of its prior value.
_DESCENT_PAYS = 0.7

_MATCHES = "id long, match_id long, value double"


def find_approximate_neighbors(
    points: DataFrame, k: int = 5, recall: float = 0.9
) -> DataFrame:
    """Find `k` approximate neighbors, with exact `distance`, for each `id` and finite `vector`.

    At least `recall` of them, as measured on a validation sample, are among the true `k` nearest.
    """
    if not 0 < recall < 1:
        raise ValueError("recall must lie between 0 and 1")
    # Among duplicate vectors, only the first k + 1 by id can be another point's nearest neighbors.
    ranked_df, n_targets = materialize_with_count(
        top_k(points.select("id", "vector"), ["vector"], ["id"], k + 1, "rank")
    )
    targets = ranked_df.drop("rank")
    neighbors_df = _forest_search(targets, n_targets, k, recall)

    # Fall back to exact search for vectors whose leaves were too sparse to yield k neighbors.
    complete_ids_df = neighbors_df.filter(col("rank") == k).select("id")
    fallback_df = _exact_search(
        targets.join(complete_ids_df, "id", "left_anti"), targets, n_targets, k
    )
    first_k_df = ranked_df.filter(col("rank") <= k).withColumnRenamed("id", "match_id")
    duplicates_df = (
        points.select("id", "vector")
        .join(targets, "id", "left_anti")
        .join(first_k_df, "vector")
    )
    return (
        neighbors_df.join(complete_ids_df, "id", "left_semi")
        .union(fallback_df)
        .union(duplicates_df.select("id", "rank", "match_id", lit(0.0)))
        .toDF("id", "neighbor_rank", "neighbor_id", "distance")
    )


def forest_leaves(
    targets: DataFrame, n_targets: int, trees: range, leaf_size: int
) -> DataFrame:
    """Assign each materialized `id` and `vector` to one `bucket` per tree, of at most `leaf_size`
    vectors. Each distinct vector must occur fewer than `leaf_size` times."""
    dimensions = targets.select(size("vector")).first()[0]
    mean_col = mean_vector(col("vector"), dimensions).alias("mean")
    tree_ids = explode(sequence(lit(trees.start), lit(trees.stop - 1)))
    pending_df = targets.withColumn("tree", tree_ids).withColumn(
        "bucket", col("tree").cast("long")
    )

    @arrow_udf("long")
    def hash_direction(
        vectors: pa.Array, means: pa.Array, seeds: pa.Array, axis_counts: pa.Array
    ) -> pa.Array:
        return cross_polytope_hashes(vectors, means, seeds, axis_counts)

    # Each axis yields two buckets (one per sign), so child buckets are half full on average.
    n_axes = least(ceil(col("n_rows") / leaf_size), lit(_MOST_AXES))
    global_mean = targets.agg(mean_col).first()[0]
    pending_df = pending_df.withColumns(
        {"mean": lit(global_mean), "n_rows": lit(n_targets)}
    )
    leaf_dfs = []
    for level in itertools.count():
        child_hash = hash_direction(
            "vector", "mean", xxhash64("tree", lit(level)), n_axes
        )
        bucketed_df = materialize(
            pending_df.select(
                "id", "tree", xxhash64("bucket", child_hash).alias("bucket")
            )
        )
        sizes_df = bucketed_df.groupBy("bucket").agg(count("*").alias("n_rows"))
        oversized_df, n_oversized = materialize_with_count(
            sizes_df.filter(col("n_rows") > leaf_size)
        )
        leaf_dfs.append(bucketed_df.join(oversized_df, "bucket", "left_anti"))
        if not n_oversized:
            return targets.join(
                functools.reduce(DataFrame.union, leaf_dfs).drop("tree"), "id"
            )
        pending_df = targets.join(bucketed_df.join(oversized_df, "bucket"), "id")
        pending_df = pending_df.join(
            materialize(pending_df.groupBy("bucket").agg(mean_col)), "bucket"
        )


def _forest_search(
    targets: DataFrame, n_targets: int, k: int, recall: float
) -> DataFrame:
    """Materialize each target's nearest neighbors found by leaf search and NN-descent."""
    leaf_size = max(LEAF_VECTORS, 4 * k)
    if n_targets <= leaf_size:
        return _exact_search(targets, targets, n_targets, k)
    in_sample = pmod(xxhash64("id"), lit(n_targets // _PANEL_VECTORS)) == 0
    ground_truth_df = _exact_search(targets.filter(in_sample), targets, n_targets, k)
    thresholds_df, n_sample = materialize_with_count(
        ground_truth_df.groupBy("id").agg(F.max("value").alias("bar"))
    )

    # Recall on the sample must exceed the target by two standard errors.
    max_miss_rate = max(
        1 - recall - 2 * math.sqrt(recall * (1 - recall) / (k * n_sample)), 1e-6
    )

    def merge_candidates(*candidate_dfs: DataFrame) -> tuple[DataFrame, float]:
        """Merge candidates into extended neighbor lists; return them and the sample's miss rate."""
        candidates_df = functools.reduce(
            DataFrame.union, [df.drop("rank") for df in candidate_dfs]
        )
        nearest_df = _select_k_nearest(
            candidates_df.dropDuplicates(["id", "match_id"]), _LIST_FACTOR * k
        )
        neighbors_df, metrics = materialize_with_metrics(
            nearest_df.join(broadcast(thresholds_df), "id", "left"),
            hits=count_if((col("rank") <= k) & (col("value") <= col("bar"))),
        )
        return neighbors_df.drop("bar"), 1 - metrics["hits"] / (k * n_sample)

    def search_leaves(trees: range) -> DataFrame:
        leaves_df = forest_leaves(targets, n_targets, trees, leaf_size)
        search = functools.partial(smallest_distances, _LIST_FACTOR * k)
        return map_groups(
            leaves_df, ["bucket"], lambda leaf: search(leaf, leaf), _MATCHES
        )

    trees, use_descent = range(_FIRST_TREES), True
    neighbors_df, miss_rate = merge_candidates(search_leaves(trees))
    # Each additional tree reduces the miss rate by roughly the same factor.
    decay_per_tree = min(miss_rate, 0.9) ** (1 / _FIRST_TREES)
    while (prev_miss_rate := miss_rate) > max_miss_rate:
        if use_descent:
            neighbors_df, miss_rate = merge_candidates(
                neighbors_df, _nn_descent_step(targets, n_targets, neighbors_df, k)
            )
        else:
            n_extra_trees = math.ceil(
                1.1 * math.log(max_miss_rate / miss_rate, decay_per_tree)
            )
            trees = range(trees.stop, trees.stop + min(n_extra_trees, 2 * trees.stop))
            neighbors_df, miss_rate = merge_candidates(
                neighbors_df, search_leaves(trees)
            )
        use_descent = not use_descent or miss_rate < _DESCENT_PAYS * prev_miss_rate
    return neighbors_df.filter(col("rank") <= k)


def _nn_descent_step(
    targets: DataFrame, n_targets: int, neighbors_df: DataFrame, k: int
) -> DataFrame:
    """Generate candidate pairs within each vector's neighborhood (`circle`): its neighbors and up
    to as many of its nearest reverse neighbors. The cap keeps hub vectors from causing skew.
    """
    list_size = _LIST_FACTOR * k
    reverse_df = top_k(
        neighbors_df.drop("rank"), ["match_id"], ["value", "id"], list_size, "rank"
    )
    neighborhoods_df = (
        neighbors_df["id", "match_id"]
        .union(reverse_df["match_id", "id"])
        .toDF("circle", "id")
    )
    thresholds_df = neighbors_df.filter(col("rank") == list_size).select(
        "id", col("value").alias("bar")
    )
    vectors_df = targets.join(thresholds_df, "id", "left").fillna({"bar": math.inf})
    shard = hash_shard(lit(n_targets // _CIRCLES_PER_GROUP + 1), "circle")
    members_df = (
        neighborhoods_df.distinct().join(vectors_df, "id").withColumn("group", shard)
    )
    return map_groups(members_df, ["group"], introductions, _MATCHES)


def _exact_search(
    probes: DataFrame, targets: DataFrame, n_targets: int, k: int
) -> DataFrame:
    """Materialize the exact `k` nearest targets for a small set of probes, by brute force."""
    probes, n_probes = materialize_with_count(probes)
    if not n_probes:
        targets = targets.limit(0)
    block_counts = (
        lit(n // BLOCK_VECTORS.of(targets) + 1) for n in (n_probes, n_targets)
    )
    join_sides = (df.withColumn("cell", lit(0)) for df in (probes, targets))
    kernel = functools.partial(smallest_distances, k)
    return materialize(
        _select_k_nearest(match_in_blocks(*join_sides, *block_counts, kernel), k)
    )


def _select_k_nearest(candidates_df: DataFrame, k: int) -> DataFrame:
    ranked_df = top_k(candidates_df, ["id"], ["value", "match_id"], k, "rank")
    return ranked_df.select("id", "rank", "match_id", "value")
