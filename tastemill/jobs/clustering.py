"""Group labeled points into k clusters and write a text report."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from tastemill.operators.clustering.clusters import (
    REPORT_ORDER,
    assign_majority_labels,
    count_labels,
    build_report_lines,
    specimens_to_points,
)
from tastemill.operators.clustering.linkage import cluster_all_points
from tastemill.plans.scratch import materialize, materialize_with_count
from tastemill.sources.lines import CSV_POINTS, read_numbered_lines
from tastemill.sources.sinks import validate_output_paths, write_text
from tastemill.sources.tables import MEASUREMENTS, SCHEMAS


@dataclass(frozen=True)
class ClusteringResult:
    """The cluster id, name and size for each valid point, and the number of invalid points."""

    members: DataFrame
    n_unusable: int


def cluster_specimens(
    spark: SparkSession,
    points: str | DataFrame,
    k: int,
    output: str,
    priority: Sequence[str] = (),
    single_file: bool = False,
) -> ClusteringResult:
    """Merge all points into `k` clusters and write each cluster's name, points and size, followed
    by the number of points whose label differs from their cluster's name.

    `points` is a specimens DataFrame, a specimens table path ending in `.parquet`, or a headerless
    CSV path. Clusters are named by majority label, with ties broken by the order of `priority`.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    specimens = points
    if isinstance(points, str):
        validate_output_paths(spark, [output], [points])
        specimens = _read_specimens(spark, points)
    clustered_df = cluster_all_points(
        specimens_to_points(specimens), len(MEASUREMENTS), k
    )
    members, n_valid = materialize_with_count(clustered_df)
    cluster_names = materialize(
        assign_majority_labels(count_labels(members), priority=priority)
    )
    write_text(
        build_report_lines(members, cluster_names), output, REPORT_ORDER, single_file
    )

    is_misassigned = coalesce(col("label") != col("cluster_name"), lit(False))
    assignments = (
        members.join(cluster_names, "cluster_id")
        .select("id", "label", "cluster_id", "cluster_name", "cluster_size")
        .withColumn("misassigned", is_misassigned)
    )
    return ClusteringResult(assignments, specimens.count() - n_valid)


def _read_specimens(spark: SparkSession, path: str) -> DataFrame:
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.schema(SCHEMAS["specimens"]).parquet(path)
    parsed_df = CSV_POINTS.parse(read_numbered_lines(spark, path)).filter(
        col("status") != "blank"
    )
    null_plot_id = lit(None).cast("long")
    return parsed_df.withColumnRenamed("line_id", "specimen_id").withColumn(
        "plot_id", null_plot_id
    )
