"""Triangle counts, which distinguish vertices in dense groups from those that bridge groups."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_intersect,
    col,
    collect_list,
    count,
    explode,
    when,
)

from tastemill.functions.stats import safe_divide
from tastemill.operators.graph.structure import Graph, with_endpoint_labels
from tastemill.plans.scratch import materialize


def count_triangles(graph: Graph) -> DataFrame:
    """Return every vertex with its `degree`, `n_triangles` and `clustering_coefficient`.

    Each edge is oriented toward its higher-degree endpoint. This bounds every out-degree by
    sqrt(2 * n_edges), regardless of in-degree, and each triangle is found exactly once: at the edge
    whose endpoints both point to its third vertex (Schank and Wagner, 2005).
    """
    degrees = materialize(graph.degrees())
    with_degrees = with_endpoint_labels(
        graph.edges, degrees.withColumnRenamed("degree", "label")
    )
    is_forward = col("src_label") <= col("dst_label")
    oriented_edges = with_degrees.select(
        when(is_forward, col("src")).otherwise(col("dst")).alias("id"),
        when(is_forward, col("dst")).otherwise(col("src")).alias("above"),
    )
    adjacency = materialize(
        oriented_edges.groupBy("id").agg(collect_list("above").alias("above"))
    )
    triangles = (
        adjacency.withColumn("second", explode("above"))
        .join(adjacency.toDF("second", "above_second"), "second")
        .withColumn("third", explode(array_intersect("above", "above_second")))
    )
    triangle_vertices = triangles.select(
        explode(array("id", "second", "third")).alias("id")
    )
    counts = triangle_vertices.groupBy("id").agg(count("*").alias("n_triangles"))
    n_pairs = col("degree") / 2 * (col("degree") - 1)
    return (
        degrees.join(counts, "id", "left")
        .fillna({"n_triangles": 0})
        .withColumn("clustering_coefficient", safe_divide(col("n_triangles"), n_pairs))
    )
