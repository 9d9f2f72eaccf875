"""Queries on the graph linking `half_star_ratings` users with at least three co-rated movies."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, substring

from tastemill.jobs.graph import (
    analyze_stored_graph,
    build_hierarchy,
    write_level,
    write_member_lists,
)
from tastemill.operators.graph import blocks, communities, cuts, paths, structure
from tastemill.operators.graph.louvain import detect_louvain_communities
from tastemill.operators.graph.modularity import attribute_modularity
from tastemill.operators.graph.structure import Graph
from tastemill.operators.graph.triangles import count_triangles
from tastemill.operators.ratings import (
    HALF_STAR_SCALE,
    get_latest_ratings,
    get_rated_pairs,
)
from tastemill.plans.ordering import collect_ordered_lists
from tastemill.plans.scratch import materialize, scratch_path
from tastemill.sources.sinks import write_table
from tastemill.sources.tables import load_table

_SAMPLED_SOURCES = 128

_GRAPH = """rated AS (SELECT DISTINCT user_id, movie_id FROM half_star_ratings),
edges AS (
    SELECT src, dst, count(*) AS n_common
    FROM rated a (src, movie_id) JOIN rated b (dst, movie_id) USING (movie_id)
    WHERE src < dst GROUP BY ALL HAVING n_common >= 3),
arcs AS (SELECT src AS user_id, dst AS other FROM edges UNION ALL SELECT dst, src FROM edges),
degrees AS (
    SELECT user_id, count(other) AS degree
    FROM (SELECT DISTINCT user_id FROM rated) LEFT JOIN arcs USING (user_id) GROUP BY ALL)"""


def _load_ratings(spark: SparkSession, folder: str) -> DataFrame:
    return load_table(spark, folder, "half_star_ratings")


def _build_graph(spark: SparkSession, folder: str) -> Graph:
    return Graph.from_ratings(_load_ratings(spark, folder))


def _find_best_cut(graph: Graph) -> DataFrame:
    return cuts.best_cut(graph, cuts.scored_edges(graph.components))


def graph_size(spark: SparkSession, folder: str) -> DataFrame:
    """Count the vertices (including isolated vertices) and edges."""
    return _build_graph(spark, folder).size()


GRAPH_SIZE_SQL = f"""
WITH {_GRAPH}
SELECT count(*) AS n_vertices, (SELECT count(*) FROM edges) AS n_edges FROM degrees"""


def co_rating_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the edge list, with the number of co-rated movies per edge."""
    edges = structure.build_co_rating_edges(
        materialize(get_rated_pairs(_load_ratings(spark, folder)))
    )
    return write_table(edges, scratch_path(spark, "edges"))


CO_RATING_EDGES_SQL = f"WITH {_GRAPH} SELECT * FROM edges"


def graph_vertices(spark: SparkSession, folder: str) -> DataFrame:
    """Return each user's rated movies and vertex degree."""
    pairs = materialize(get_rated_pairs(_load_ratings(spark, folder)))
    user_movies = collect_ordered_lists(
        pairs, ["user_id"], ["movie_id"], ",", movie_ids=col("movie_id")
    )
    degrees = Graph.from_pairs(pairs).degrees().withColumnRenamed("id", "user_id")
    return user_movies.join(degrees, "user_id").withColumnRenamed(
        "n_entries", "n_movies"
    )


GRAPH_VERTICES_SQL = f"""
WITH {_GRAPH}
SELECT user_id, count(*) AS n_movies, string_agg(movie_id, ',' ORDER BY movie_id) AS movie_ids,
    degree
FROM rated JOIN degrees USING (user_id) GROUP BY ALL"""


def graph_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ID (minimum user ID) and size of each user's connected component."""
    members = _build_graph(spark, folder).component_members()
    return members.toDF("user_id", "component_id", "component_size")


GRAPH_COMPONENTS_SQL = f"""
WITH RECURSIVE {_GRAPH},
reach (start, user_id) AS (
    SELECT user_id, user_id FROM degrees
    UNION SELECT start, other FROM reach JOIN arcs USING (user_id))
SELECT start AS user_id, min(reach.user_id) AS component_id, count(*) AS component_size
FROM reach GROUP BY start"""


def graph_triangles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each user's triangle count and local clustering coefficient."""
    return count_triangles(_build_graph(spark, folder)).withColumnRenamed(
        "id", "user_id"
    )


GRAPH_TRIANGLES_SQL = f"""
WITH {_GRAPH},
corners AS (
    SELECT a.user_id, count(*) AS n
    FROM arcs a JOIN arcs b USING (user_id) JOIN edges ON src = a.other AND dst = b.other
    GROUP BY ALL)
SELECT user_id, degree, coalesce(n, 0) AS n_triangles,
    coalesce(n / (degree * (degree - 1) / 2), 0) AS clustering_coefficient
FROM degrees LEFT JOIN corners USING (user_id)"""


def graph_cut_users(spark: SparkSession, folder: str) -> DataFrame:
    """Return cut vertex statistics: how removing each user would split their component, and how
    many of their edges are bridges."""
    return blocks.cut_vertices(_build_graph(spark, folder)).withColumnRenamed(
        "id", "user_id"
    )


def community_hierarchy(spark: SparkSession, folder: str) -> DataFrame:
    """Save and return metrics for each level of the edge betweenness hierarchy, from connected
    components to singletons. Write the best level's member lists from the saved hierarchy.
    """
    graph_path, levels_path, members_path = (
        scratch_path(spark, name) for name in ("graph", "levels", "members")
    )
    _build_graph(spark, folder).save(graph_path)
    levels = build_hierarchy(spark, graph_path, levels_path).levels
    write_level(spark, levels_path, members_path)
    return levels


def stored_graph_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each component's size, path lengths and communities using only the saved graph."""
    graph_path, *output_paths = (
        scratch_path(spark, name) for name in ("graph", "scores", "communities")
    )
    _build_graph(spark, folder).save(graph_path)
    profiles = analyze_stored_graph(
        spark, graph_path, *output_paths
    ).component_profiles()
    return profiles.withColumnRenamed("component", "component_id")


def hub_shortest_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Compute distances and shortest path counts from each component's highest-degree user."""
    return paths.hub_paths(_build_graph(spark, folder)).withColumnRenamed(
        "id", "user_id"
    )


def edge_betweenness(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact edge betweenness centrality, which is high for edges between communities."""
    return paths.edge_betweenness(_build_graph(spark, folder).components).drop(
        "component", "hops"
    )


def approx_edge_betweenness(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate edge betweenness from a fixed-size sample of source vertices per component."""
    estimates = paths.edge_betweenness(
        _build_graph(spark, folder).components, _SAMPLED_SOURCES
    )
    return estimates.select(
        "src", "dst", col("betweenness").alias("approx_betweenness")
    )


def segment_modularity(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the modularity of grouping users by each of gender, age, occupation and ZIP area."""
    attributes = load_table(spark, folder, "viewers").select(
        col("user_id").alias("id"),
        "gender",
        "age",
        "occupation",
        substring("zip_code", 1, 3).alias("zip_area"),
    )
    return attribute_modularity(_build_graph(spark, folder), attributes)


SEGMENT_MODULARITY_SQL = f"""
WITH {_GRAPH},
members AS (
    SELECT user_id, degree, unnest(['gender', 'age', 'occupation', 'zip_area']) AS attribute,
        unnest([gender, age::VARCHAR, occupation::VARCHAR, left(zip_code, 3)]) AS value
    FROM degrees LEFT JOIN viewers USING (user_id)),
volumes AS (SELECT attribute, value, sum(degree) AS volume FROM members GROUP BY ALL),
inside AS (
    SELECT a.attribute, count(*) AS n
    FROM edges JOIN members a ON a.user_id = src JOIN members b ON b.user_id = dst
    WHERE a.attribute = b.attribute AND a.value IS NOT DISTINCT FROM b.value GROUP BY ALL)
SELECT attribute, count(*) AS n_groups, coalesce(n, 0) AS inner_edges,
    coalesce(n, 0) / m - sum(pow(volume / (2 * m), 2)) AS modularity
FROM volumes LEFT JOIN inside USING (attribute), (SELECT nullif(count(*), 0) AS m FROM edges)
GROUP BY attribute, n, m"""


def betweenness_communities(spark: SparkSession, folder: str) -> DataFrame:
    """Assign users to communities at the maximum-modularity cut, computing betweenness once."""
    graph = _build_graph(spark, folder)
    return communities.get_memberships(graph, _find_best_cut(graph))


def rescored_communities(spark: SparkSession, folder: str) -> DataFrame:
    """Assign users to communities by Girvan-Newman, recomputing betweenness after each removal."""
    graph = _build_graph(spark, folder)
    return communities.get_memberships(graph, cuts.rescored_cut(graph))


def approx_communities(spark: SparkSession, folder: str) -> DataFrame:
    """Assign users to communities by Louvain modularity optimization, without betweenness."""
    graph = _build_graph(spark, folder)
    return communities.get_memberships(graph, detect_louvain_communities(graph))


def community_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write `betweenness_communities` member lists and return them with sizes and edge counts."""
    graph = _build_graph(spark, folder)
    labels = _find_best_cut(graph)
    write_member_lists(labels, scratch_path(spark, "communities"))
    summary = communities.summarize_communities(graph, labels)
    return summary.withColumnRenamed("label", "community_id").select(
        "community_id", "line_no", "members", "n_members", "inner_edges", "outer_edges"
    )


def community_bridges(spark: SparkSession, folder: str) -> DataFrame:
    """Find adjacent `betweenness_communities` and the top-scoring edge between each pair."""
    graph = _build_graph(spark, folder)
    scored_edges = cuts.scored_edges(graph.components)
    return communities.find_community_bridges(
        scored_edges, cuts.best_cut(graph, scored_edges)
    )


def community_favorites(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five top-rated movies for each community in `betweenness_communities`."""
    latest_ratings = get_latest_ratings(_load_ratings(spark, folder), HALF_STAR_SCALE)
    return (
        communities.top_movies_per_community(
            _find_best_cut(_build_graph(spark, folder)), latest_ratings
        )
        .join(load_table(spark, folder, "movies"), "movie_id", "left")
        .select("label", "movie_rank", "movie_id", "title", "n_ratings", "avg_rating")
        .withColumnsRenamed({"label": "community_id", "n_ratings": "n_raters"})
    )
