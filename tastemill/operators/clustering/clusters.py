"""Summarize clusters of labeled points: centroids, majority labels, errors and the text report.

Points have an `id`, a `vector` and a nullable `label`; members also have a `cluster_id`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    format_string,
    greatest,
    inline_outer,
    lit,
    stack,
    struct,
    transform,
    try_divide,
    when,
)

from tastemill.functions.stats import round_for_comparison, safe_divide, total
from tastemill.functions.text import format_measurement
from tastemill.functions.vectors import (
    euclidean_distance,
    is_valid_vector,
    mean_vector,
    within_sum_of_squares,
)
from tastemill.plans.scratch import materialize, materialize_with_metrics
from tastemill.plans.skew import tiled_join
from tastemill.plans.summaries import aggregate_summary_rows
from tastemill.sources.tables import MEASUREMENTS

# Line prefixes used in the cluster report.
_HEADING_PREFIX = "cluster "
_SIZE_LINE_PREFIX = "Number of points in this cluster: "
_ERRORS_LINE_PREFIX = "Number of points assigned to wrong cluster: "

# Sort columns for the output of `build_report_lines`.
REPORT_ORDER = ["is_footer", "cluster_id", "section", "id"]


def specimens_to_points(specimens_df: DataFrame) -> DataFrame:
    """Convert specimens with four finite measurements to points, keeping their `plot_id`."""
    points_df = specimens_df.select(
        col("specimen_id").alias("id"),
        "plot_id",
        array(*MEASUREMENTS).alias("vector"),
        col("species").alias("label"),
    )
    return points_df.filter(is_valid_vector(col("vector"), len(MEASUREMENTS)))


def measurement_columns() -> list[Column]:
    """Unpack a specimen `vector` into its four named measurement columns."""
    return [col("vector")[i].alias(name) for i, name in enumerate(MEASUREMENTS)]


def compute_centroids(points_df: DataFrame, dimensions: int, *keys: str) -> DataFrame:
    """Compute each group's `size`, mean `vector` and within-cluster sum of squares `within_ss`."""
    return points_df.groupBy(*keys).agg(
        count("*").alias("size"),
        mean_vector(col("vector"), dimensions).alias("vector"),
        within_sum_of_squares(col("vector"), dimensions).alias("within_ss"),
    )


def count_labels(members_df: DataFrame, *keys: str) -> DataFrame:
    """Count the members per cluster and label as `n`, including null labels."""
    return members_df.groupBy(*keys, "cluster_id", "label").agg(count("*").alias("n"))


def assign_majority_labels(
    counts_df: DataFrame, *keys: str, priority: Sequence[str] = ()
) -> DataFrame:
    """Aggregate `count_labels` output into each cluster's `cluster_size`, most frequent label
    (`cluster_name`) and number of members with a different label (`n_misassigned`).

    Ties are broken by position in `priority` (earliest first), then by code point order.
    """
    labeled_count = when(col("label").isNotNull(), col("n"))
    priority_score = array_position(
        lit(list(reversed(priority))).cast("array<string>"), col("label")
    )
    sort_key = when(
        col("label").isNotNull(), struct(-col("n"), -priority_score, "label")
    )
    return counts_df.groupBy(*keys, "cluster_id").agg(
        F.sum("n").alias("cluster_size"),
        F.min(sort_key)["label"].alias("cluster_name"),
        coalesce(F.sum(labeled_count) - F.max(labeled_count), lit(0)).alias(
            "n_misassigned"
        ),
    )


def compute_errors_by_k(
    members_df: DataFrame, dimensions: int, k_values: Sequence[int]
) -> DataFrame:
    """Compute `n_clusters`, `n_misassigned` and `within_ss` per `k` of `cluster_by_group` output."""
    members_df = materialize(members_df)
    errors_df = assign_majority_labels(count_labels(members_df, "k"), "k").select(
        "k", "n_misassigned"
    )
    within_ss_df = compute_centroids(members_df, dimensions, "k", "cluster_id").select(
        "k", "within_ss"
    )

    def build_aggregations(k: int) -> dict[str, Column]:
        matches_k = col("k") == k
        return {
            "k": lit(k),
            "n_clusters": count(when(matches_k, col("n_misassigned"))),
            "n_misassigned": total(when(matches_k, col("n_misassigned"))),
            "within_ss": total(when(matches_k, col("within_ss"))),
        }

    metrics_df = errors_df.unionByName(within_ss_df, allowMissingColumns=True)
    return aggregate_summary_rows(metrics_df, [build_aggregations(k) for k in k_values])


def build_report_lines(
    members_df: DataFrame, labels_df: DataFrame, *keys: str
) -> DataFrame:
    """Build the `line` rows of one report per value of `keys`, to be sorted by `REPORT_ORDER`.

    Each cluster's section lists its name, its members, its size and an empty line; the footer gives
    the misassigned total. `labels_df` is the output of `assign_majority_labels`.
    """

    def to_lines(
        df: DataFrame, section: Column, line: Column, **sort_cols: Column
    ) -> DataFrame:
        sort_cols = {
            "is_footer": lit(False),
            "id": lit(0),
            "section": section,
            **sort_cols,
        }
        return df.withColumns({**sort_cols, "line": line}).select(
            *keys, *REPORT_ORDER, "line"
        )

    values = transform("vector", format_measurement)
    point_line = format_string(
        "(%s)", concat_ws(",", values, coalesce("label", lit("")))
    )
    heading = concat_ws("", lit(_HEADING_PREFIX), "cluster_name")
    size_line = concat(lit(_SIZE_LINE_PREFIX), "cluster_size")
    cluster_lines = stack(lit(3), lit(0), heading, lit(2), size_line, lit(3), lit(""))
    errors_df = labels_df.groupBy(*keys).agg(total("n_misassigned").alias("n"))
    footer = concat(lit(_ERRORS_LINE_PREFIX), "n")
    return (
        to_lines(members_df, lit(1), point_line, id=col("id"))
        .union(
            to_lines(
                labels_df.select("*", cluster_lines.alias("part", "text")),
                col("part"),
                col("text"),
            )
        )
        .union(
            to_lines(errors_df, lit(0), footer, is_footer=lit(True), cluster_id=lit(0))
        )
    )


def with_nearest_label(
    points_df: DataFrame, dimensions: int, min_percent: int = 1
) -> DataFrame:
    """Add the `nearest_label` by centroid and the rounded `distance` to it; null without centroids.

    Only labels with at least `min_percent` of the labeled points get a centroid. There are at most
    100 of them, so they are inlined in the plan as literals to avoid shuffling the points.
    """
    if min_percent < 1:
        raise ValueError("min_percent must be at least 1")
    centroids_df = compute_centroids(
        points_df.dropna(subset=["label"]), dimensions, "label"
    ).drop("within_ss")
    centroids_df, metrics = materialize_with_metrics(centroids_df, n=total("size"))
    centroid_rows = centroids_df.filter(
        col("size") * 100 >= metrics["n"] * min_percent
    ).take(100)
    candidates = [
        struct(
            round_for_comparison(
                euclidean_distance(col("vector"), lit(row.vector), dimensions)
            ),
            lit(row.label),
        )
        for row in centroid_rows
    ]
    candidate_array = array(*candidates).cast(
        "array<struct<distance:double,nearest_label:string>>"
    )
    nearest = array_min(candidate_array)
    return points_df.select("*", inline_outer(array(nearest)))


def with_silhouette(
    members_df: DataFrame, dimensions: int, group_col: str
) -> DataFrame:
    """Add the `silhouette` coefficient (Rousseeuw, 1987) to materialized members. It ranges from -1
    to 1 and compares a member's mean distance to its own cluster with that to the nearest other
    cluster in its group. It is 0 for singleton clusters and for groups with only one cluster.

    Duplicate members are scored once. Large groups are joined in tiles and the partial sums added.
    """
    site_cols = ["cluster_id", "vector"]
    sites_df = materialize(
        members_df.groupBy(group_col, *site_cols).agg(
            F.min("id").alias("site"), count("*").alias("n")
        )
    )
    other_sites_df = sites_df.select(group_col, *site_cols, "n").toDF(
        group_col, "other", "there", "n"
    )
    distance = euclidean_distance(col("vector"), col("there"), dimensions)
    is_same_cluster = col("other") == col("cluster_id")
    a = col("a")
    b = col("b")
    scores_df = (
        tiled_join(sites_df.drop("n"), other_sites_df, [group_col], sites_df)
        .groupBy("site", "cluster_id", "other")
        .agg(F.sum(distance * col("n")).alias("sum"), F.sum("n").alias("n"))
        .groupBy("site")
        .agg(
            F.min(when(is_same_cluster, try_divide("sum", col("n") - 1))).alias("a"),
            F.min(when(~is_same_cluster, col("sum") / col("n"))).alias("b"),
        )
        .select(
            "site",
            round_for_comparison(safe_divide(b - a, greatest(a, b))).alias(
                "silhouette"
            ),
        )
    )
    site_scores_df = materialize(
        sites_df.join(scores_df, "site").select(*site_cols, "silhouette")
    )
    return members_df.join(site_scores_df, site_cols).select(
        *members_df.columns, "silhouette"
    )
