"""Skew-tolerant spatial partitioning of points into compact regions of bounded load."""

import functools
import itertools
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    ceil,
    col,
    count,
    expr,
    get,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from tastemill.kernels.regions import tree_table
from tastemill.plans.groups import map_groups
from tastemill.plans.scratch import materialize, materialize_with_count

# Target load of a region as a fraction of capacity, leaving headroom for sampling error.
_TARGET_FILL_RATIO = 0.8
# Maximum number of parts per region split, and the number of points sampled per part.
_MOST_PARTS, _SAMPLE_PER_PART = 64, 256
# Maximum number of regions whose k-d trees (under a kilobyte each) may be broadcast.
_MAX_BROADCAST_REGIONS = 10_000
# Coordinates are clamped to this magnitude before rotation so that sums cannot overflow.
_MAX_COORDINATE = 1e300


def assign_balanced_regions(
    points: DataFrame, dimensions: int, keys: Sequence[str], capacity: int, seed: int
) -> DataFrame:
    """Assign a `region` within its group to each materialized row of `id`, `vector` and `load`.

    A region above `capacity` is split by a k-d tree fitted to a sample of its points, and the parts
    are measured and split again as needed. Identical vectors stay together, which is the only way a
    region can exceed capacity. Each `seed` gives a different rotation, and so different boundaries.
    """
    initial_cols = {
        "region": xxhash64(lit(seed), *keys),
        "place": _rotate_vector(dimensions, seed),
    }
    pending = points.withColumns(initial_cols)
    finished = []
    for level in itertools.count():
        loads = pending.groupBy("region").agg(
            F.sum("load").alias("total"),
            count("*").alias("n_points"),
            (F.min(xxhash64("place")) < F.max(xxhash64("place"))).alias("is_divisible"),
        )
        oversized, n_oversized = materialize_with_count(
            loads.filter(f"total > {capacity} AND is_divisible")
        )
        if not n_oversized:
            return functools.reduce(DataFrame.unionByName, finished, pending).drop(
                "place"
            )
        prepare_lookup = (
            broadcast if n_oversized <= _MAX_BROADCAST_REGIONS else materialize
        )
        n_parts = least(
            ceil(col("total") / (_TARGET_FILL_RATIO * capacity)), lit(_MOST_PARTS)
        )
        bucket = pmod(xxhash64("id", "region"), col("n_points"))
        sample = pending.join(prepare_lookup(oversized), "region").filter(
            bucket < n_parts * _SAMPLE_PER_PART
        )
        trees = map_groups(
            sample.select("region", "place", "load", n_parts.alias("n_parts")),
            ["region"],
            tree_table,
            "region long, axes array<int>, cuts array<double>",
        )
        finished.append(pending.join(prepare_lookup(oversized), "region", "left_anti"))
        to_split = pending.join(prepare_lookup(trees), "region")
        subregion = xxhash64("region", lit(level), _kd_tree_leaf())
        pending = materialize(
            to_split.withColumn("region", subregion).drop("axes", "cuts")
        )


def _rotate_vector(dimensions: int, seed: int) -> Column:
    rotation = np.linalg.qr(
        np.random.default_rng(seed).normal(size=(dimensions, dimensions))
    )[0]
    clamped = [
        f"greatest(least(vector[{i}], {_MAX_COORDINATE}), -{_MAX_COORDINATE})"
        for i in range(dimensions)
    ]
    rotated = [
        " + ".join(f"{x} * {factor}D" for x, factor in zip(clamped, row))
        for row in rotation
    ]
    return expr(f"array({', '.join(rotated)})")


def _kd_tree_leaf() -> Column:
    def descend(node: Column, _: Column) -> Column:
        is_above = get("place", get("axes", node)) > get("cuts", node)
        return 2 * node + when(is_above, 1).otherwise(0)

    levels = sequence(lit(1), lit((_MOST_PARTS - 1).bit_length()))
    return aggregate(levels, lit(1), descend)
