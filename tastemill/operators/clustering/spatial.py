"""Exact nearest-neighbor search for low-dimensional points, using equi-joins on grid cells.

Points are rows with a unique `id` and a `vector` of finite numbers.
"""

import functools
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count_if,
    explode,
    floor,
    least,
    lit,
    percentile_approx,
    sequence,
    struct,
    when,
    xxhash64,
)

from tastemill.functions.stats import COMPARISON_DECIMALS, round_for_comparison
from tastemill.functions.vectors import euclidean_distance
from tastemill.operators.overlap import SET_PAIR, JoinFn, to_set_rows, co_occurrences
from tastemill.plans.scratch import materialize, materialize_with_metrics
from tastemill.plans.skew import fan_out_join, tiled_join

# Maximum number of grid dimensions; a search probes two cells along each.
GRID_AXES = 4

# The first search is sized so that a typical point shares its cell with about this many others.
_POINTS_PER_CELL = 8

# With at most this many probe points left, they are broadcast and the search radius grows faster.
_SMALL_POINT_COUNT = 256

# Distances this close may round to the same value.
_TIE_MARGIN = 2 * 10.0**-COMPARISON_DECIMALS


@dataclass(frozen=True)
class Sites:
    """Points deduplicated by vector, each with its smallest `id` and its point count in `size`.

    `width` is the 10th-90th percentile range averaged over the axes; `diameter` bounds every distance.
    """

    rows: DataFrame
    count: int
    width: float
    diameter: float

    @classmethod
    def of(
        cls,
        points: DataFrame,
        dimensions: int,
        by: Sequence[str] = (),
        size: Column | None = None,
    ) -> "Sites":
        """Deduplicate points by vector within each group and compute their extent. `size` is the
        aggregate expression for a site's size and defaults to a count."""
        sites = points.groupBy(*by, "vector").agg(
            F.min("id").alias("id"),
            (F.count("*") if size is None else size).alias("size"),
        )
        coords = [col("vector")[i] for i in range(dimensions)]
        quantiles = array(
            *[percentile_approx(x, [0.0, 0.1, 0.9, 1.0], 100) for x in coords]
        )
        rows, metrics = materialize_with_metrics(
            sites, count=F.count("*"), quantiles=quantiles
        )
        if not metrics["count"]:
            return cls(rows, 0, 1.0, 0.0)
        diameter = math.hypot(*[high - low for low, _, _, high in metrics["quantiles"]])
        width = sum(
            (high - low) / dimensions for _, low, high, _ in metrics["quantiles"]
        )
        return cls(
            rows, metrics["count"], min(width or diameter or 1.0, 1e300), diameter
        )


def grid_cell(cell_size: float, n_axes: int) -> list[Column]:
    """Return the integer coordinates of the grid cell containing `vector`."""
    return [floor(col("vector")[i] / cell_size) for i in range(n_axes)]


def compute_pairwise_distances(
    points: DataFrame, dimensions: int, group_col: str
) -> DataFrame:
    """Compute the `distance` of every pair `a` < `b` within a group; large groups are tiled."""
    distance = euclidean_distance(col("value_a"), col("value_b"), dimensions)
    pairs = co_occurrences(to_set_rows(points, "id", group_col, "vector"))
    return pairs.select(
        *SET_PAIR, col("element").alias(group_col), distance.alias("distance")
    )


def find_nearest_neighbors(
    points: DataFrame, dimensions: int, by: Sequence[str] = ()
) -> DataFrame:
    """Add each point's `nearest_id` in its group and their rounded `distance`, or null if none.

    Ties are broken by the smaller id. Duplicate vectors are searched only once.
    """
    sites = Sites.of(points, dimensions, by)
    nearest_sites = materialize(
        _find_nearest_sites(sites, dimensions, by).withColumnRenamed("id", "_site")
    )
    with_site = points.join(nearest_sites, [*by, "vector"])
    is_duplicate = col("id") != col("_site")
    first_duplicates = (
        with_site.filter(is_duplicate)
        .groupBy("_site")
        .agg(F.min("id"))
        .toDF("id", "_second")
    )

    duplicate_id = when(is_duplicate, col("_site")).otherwise(col("_second"))
    zero_distance_match = struct(
        lit(0.0).alias("distance"), duplicate_id.alias("nearest_id")
    )
    nearest_duplicate = when(duplicate_id.isNotNull(), zero_distance_match)
    return (
        with_site.join(first_duplicates, "id", "left")
        .withColumn("nearest", least(nearest_duplicate, "nearest"))
        .select(*points.columns, "nearest.nearest_id", "nearest.distance")
    )


def with_mutual_flag(neighbors: DataFrame) -> DataFrame:
    """Flag mutual nearest neighbors with `is_mutual` in the output of `find_nearest_neighbors`."""
    neighbors = materialize(neighbors)
    reversed_pairs = neighbors.select("nearest_id", "id", lit(True)).toDF(
        "id", "nearest_id", "is_mutual"
    )
    return neighbors.join(reversed_pairs, ["id", "nearest_id"], "left").fillna(
        {"is_mutual": False}
    )


def find_close_pairs(points: DataFrame, radius: float, dimensions: int) -> DataFrame:
    """Find all pairs of sites `a` <= `b` whose rounded `distance` is at most `radius`.

    Duplicate points form one site, identified by their smallest id. `n_pairs` counts the point
    pairs that a row represents; a site with several points is paired with itself.
    """
    if radius < 0:
        raise ValueError("the radius must not be negative")
    sites = Sites.of(points, dimensions).rows
    keyed = sites.select(struct("id", "size").alias("id"), "vector")
    matches = _join_within_radius(
        keyed, keyed, radius, dimensions, (), tiled_join
    ).filter("id < nearest_id")
    cross_pairs = matches.selectExpr(
        "id.id", "nearest_id.id", "distance", "id.size * nearest_id.size"
    )
    self_pairs = sites.filter("size > 1").selectExpr(
        "id", "id", "0D", "size * (size - 1) div 2"
    )
    return cross_pairs.union(self_pairs).toDF(*SET_PAIR, "distance", "n_pairs")


def _join_within_radius(
    probes: DataFrame,
    targets: DataFrame,
    radius: float,
    dimensions: int,
    by: Sequence[str],
    join_fn: JoinFn,
) -> DataFrame:
    """Join each probe `id` to every other target `nearest_id` with `distance` within `radius`."""
    padded_radius = radius + _TIE_MARGIN
    cell_size = 2 * padded_radius
    n_axes = min(dimensions, GRID_AXES)
    probe_cells = probes.select(*by, "id", col("vector").alias("probe"))
    for i in range(n_axes):
        low, high = (
            floor(col("probe")[i] / cell_size + shift) for shift in (-0.5, 0.5)
        )
        probe_cells = probe_cells.withColumn(f"cell_{i}", explode(sequence(low, high)))
    probe_key = xxhash64(*[f"cell_{i}" for i in range(n_axes)])
    probe_cells = probe_cells.select(*by, probe_key.alias("cell"), "id", "probe")
    target_key = xxhash64(*grid_cell(cell_size, n_axes))
    target_cells = targets.select(
        *by, target_key.alias("cell"), col("id").alias("nearest_id"), "vector"
    )

    distance = euclidean_distance(col("probe"), col("vector"), dimensions)
    return (
        join_fn(probe_cells, target_cells, [*by, "cell"])
        .filter((distance <= padded_radius) & (col("id") != col("nearest_id")))
        .select("id", "nearest_id", round_for_comparison(distance).alias("distance"))
        .filter(col("distance") <= radius)
    )


def _broadcast_join(few: DataFrame, many: DataFrame, keys: Sequence[str]) -> DataFrame:
    return many.join(broadcast(few), list(keys))


def _find_nearest_sites(sites: Sites, dimensions: int, by: Sequence[str]) -> DataFrame:
    """Find each site's `nearest` other site by repeatedly doubling the search radius.

    Unmatched sites are at least the previous radius apart, so only a few of them probe any one
    cell, and each pass stays linear however skewed the spatial distribution is.
    """
    pending = sites.rows.drop("size")
    n_pending = sites.count
    radius = estimate_sparse_radius(sites, dimensions, by)
    growth_factor = 2.0
    matched_dfs = []
    while True:
        # Once the radius has grown, a dense cluster may fall into a single cell and skew the join.
        join_fn = tiled_join if matched_dfs else fan_out_join
        if n_pending <= _SMALL_POINT_COUNT:
            join_fn = _broadcast_join
        candidates = _join_within_radius(
            pending, sites.rows, radius, dimensions, by, join_fn
        )
        nearest = candidates.groupBy("id").agg(
            F.min(struct("distance", "nearest_id")).alias("nearest")
        )
        is_unmatched = col("nearest").isNull()
        result, metrics = materialize_with_metrics(
            pending.join(nearest, "id", "left"), n=count_if(is_unmatched)
        )
        if not metrics["n"] or radius >= sites.diameter + _TIE_MARGIN:
            return functools.reduce(DataFrame.unionByName, matched_dfs, result)
        matched_dfs.append(result.filter(~is_unmatched))
        pending = result.filter(is_unmatched).drop("nearest")
        n_pending = metrics["n"]
        if n_pending <= _SMALL_POINT_COUNT:
            growth_factor *= growth_factor
        radius *= growth_factor


def estimate_sparse_radius(sites: Sites, dimensions: int, by: Sequence[str]) -> float:
    """Estimate a radius at which grid cells are sparse, even within a dense cluster of sites."""
    n_axes = min(dimensions, GRID_AXES)
    cell_size = sites.width * (_POINTS_PER_CELL / max(sites.count, 1)) ** (1 / n_axes)
    while cell_size > _TIE_MARGIN:
        cell_counts = sites.rows.groupBy(*by, *grid_cell(cell_size, n_axes)).count()
        occupancy = (
            cell_counts.agg(F.sum(F.pow("count", 2)) / F.sum("count")).first()[0] or 0
        )
        if occupancy <= 3 * _POINTS_PER_CELL:
            break
        cell_size /= (occupancy / _POINTS_PER_CELL) ** (1 / n_axes)
    return cell_size / 2
