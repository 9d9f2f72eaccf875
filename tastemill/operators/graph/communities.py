"""Summaries and statistics for the communities of a materialized labeling."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    min_by,
    struct,
    try_divide,
)

from tastemill.operators.graph.modularity import edge_tallies, modularity
from tastemill.operators.graph.structure import Graph, with_endpoint_labels
from tastemill.operators.means import top_rated_order, compute_mean_ratings
from tastemill.plans.ordering import collect_ordered_lists, top_k, with_row_index


def get_memberships(graph: Graph, labels: DataFrame) -> DataFrame:
    """Return the labeling as `user_id` and `community_id`, with its `modularity` on every row."""
    return labels.select(
        col("id").alias("user_id"),
        col("label").alias("community_id"),
        lit(modularity(graph, labels)).cast("double").alias("modularity"),
    )


def build_member_lists(labels: DataFrame) -> DataFrame:
    """Return each community's `label`, sorted comma-separated `members`, and `n_members`."""
    member_lists = collect_ordered_lists(
        labels, ["label"], ["id"], ",", members=col("id")
    )
    return member_lists.withColumnRenamed("n_entries", "n_members")


def summarize_communities(graph: Graph, labels: DataFrame) -> DataFrame:
    """Return member lists with internal and external edge counts and a 1-based `line_no` by label."""
    with_counts = build_member_lists(labels).join(
        edge_tallies(graph.edges, labels), "label", "left"
    )
    indexed = with_row_index(with_counts.drop("volume").fillna(0), ["label"], "line_no")
    return indexed.withColumn("line_no", col("line_no") + 1)


def component_profiles(
    graph: Graph, scored_edges: DataFrame, labels: DataFrame
) -> DataFrame:
    """Compute each connected `component`'s sizes, path lengths, `max_betweenness`, `n_communities`
    and `modularity_share`. Metrics that require an edge are null for an isolated vertex.

    Every shortest path adds its length to the total betweenness of `scored_edges`, so that sum gives
    `mean_hops` without another traversal.
    """
    n_edges = lit(float(graph.n_edges))
    n_vertices = col("n_vertices")
    modularity_share = try_divide("inner_edges", n_edges) - F.pow(
        try_divide("volume", 2 * n_edges), 2
    )
    # A community's label is the id of one of its members, which identifies its component.
    community_stats = (
        labels.filter("id = label")
        .join(edge_tallies(graph.edges, labels), "label", "left")
        .fillna(0)
        .join(graph.component_members(), "id")
        .groupBy("component", "n_vertices")
        .agg(
            count("*").alias("n_communities"),
            F.sum(modularity_share).alias("modularity_share"),
        )
    )
    edge_stats = scored_edges.groupBy("component").agg(
        count("*").alias("n_edges"),
        F.max("hops").alias("diameter"),
        F.sum("betweenness").alias("total_hops"),
        F.max("betweenness").alias("max_betweenness"),
    )
    return community_stats.join(edge_stats, "component", "left").select(
        "component",
        "n_vertices",
        coalesce("n_edges", lit(0)).alias("n_edges"),
        "diameter",
        try_divide("total_hops", n_vertices / 2 * (n_vertices - 1)).alias("mean_hops"),
        "max_betweenness",
        "n_communities",
        "modularity_share",
    )


def find_community_bridges(scored_edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Aggregate `scored_edges` into a graph of communities.

    Each linked pair `community_a` < `community_b` has its `n_edges`, and its highest-betweenness
    edge as `src`, `dst` and `betweenness`.
    """
    label_cols = ("src_label", "dst_label")
    edge = struct("src", "dst", "betweenness")
    return (
        with_endpoint_labels(scored_edges, labels)
        .filter("src_label != dst_label")
        .groupBy(
            least(*label_cols).alias("community_a"),
            greatest(*label_cols).alias("community_b"),
        )
        .agg(
            count("*").alias("n_edges"),
            min_by(edge, struct(-col("score"), "src", "dst")).alias("busiest"),
        )
        .select("community_a", "community_b", "n_edges", "busiest.*")
    )


def top_movies_per_community(
    labels: DataFrame, ratings: DataFrame, k: int = 5, min_raters: int = 3
) -> DataFrame:
    """Return each community's `k` top-rated movies. Expects one rating per user and movie."""
    members = labels.withColumnRenamed("id", "user_id")
    mean_ratings = compute_mean_ratings(
        ratings.join(members, "user_id"), "label", "movie_id"
    )
    eligible = mean_ratings.filter(col("n_ratings") >= min_raters)
    return top_k(eligible, ["label"], top_rated_order(), k, "movie_rank")
