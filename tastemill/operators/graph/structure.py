"""Graph construction, edge relabeling and connected components."""

import functools
import itertools
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    greatest,
    least,
    lit,
    min_by,
    stack,
    when,
    xxhash64,
)

from tastemill.kernels.graphs import component_table
from tastemill.operators.overlap import to_set_rows, find_overlapping_pairs
from tastemill.operators.ratings import get_rated_pairs
from tastemill.plans.groups import map_groups
from tastemill.plans.limits import COMPONENT_EDGES
from tastemill.plans.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)
from tastemill.sources.sinks import write_table

MIN_SHARED_MOVIES = 3

LABELS_SCHEMA = "id long, label long"


def build_co_rating_edges(
    pairs: DataFrame, min_shared: int = MIN_SHARED_MOVIES
) -> DataFrame:
    """Link users `src` < `dst` who share `n_common` >= `min_shared` movies. `pairs` must be a
    materialized table of distinct user-movie pairs."""
    user_pairs = find_overlapping_pairs(
        to_set_rows(pairs, "user_id", "movie_id"), min_shared
    )
    return user_pairs.withColumnsRenamed({"a": "src", "b": "dst"})


def symmetrize_edges(edges: DataFrame, *columns: str) -> DataFrame:
    """Return each edge in both directions, as `id` and `neighbor`."""
    both_directions = stack(lit(2), "src", "dst", "dst", "src").alias("id", "neighbor")
    return edges.select(both_directions, *columns)


def with_endpoint_labels(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Add `src_label` and `dst_label` from a materialized labeling, defaulting to the vertex id."""
    for endpoint in ("src", "dst"):
        label_col = f"{endpoint}_label"
        lookup = labels.select("id", "label").toDF(endpoint, label_col)
        edges = edges.join(lookup, endpoint, "left").withColumn(
            label_col, coalesce(label_col, endpoint)
        )
    return edges


def contract_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Replace endpoints with their labels, `src` <= `dst`, keeping self-loops and duplicates."""
    label_cols = ("src_label", "dst_label")
    new_endpoints = {"src": least(*label_cols), "dst": greatest(*label_cols)}
    return (
        with_endpoint_labels(edges, labels).withColumns(new_endpoints).drop(*label_cols)
    )


def compose_labels(labels: DataFrame, coarse_labels: DataFrame) -> DataFrame:
    """Map each label through `coarse_labels`, leaving unmatched labels unchanged."""
    lookup = coarse_labels.select("id", "label").toDF("label", "_next")
    return (
        labels.join(lookup, "label", "left")
        .withColumn("label", coalesce("_next", "label"))
        .drop("_next")
    )


def _label_by_min_hash(edges: DataFrame, seed: int) -> DataFrame:
    """Label each vertex with the lowest-hash id among itself and its neighbors; add `degree`."""
    id_hash, neighbor_hash = (xxhash64(lit(seed), name) for name in ("id", "neighbor"))
    lower_hash_id = when(neighbor_hash < id_hash, col("neighbor")).otherwise(col("id"))
    label = min_by(lower_hash_id, least(id_hash, neighbor_hash)).alias("label")
    return symmetrize_edges(edges).groupBy("id").agg(label, count("*").alias("degree"))


@dataclass(frozen=True)
class Components:
    """The connected components of `edges`.

    `members` has one row per non-isolated vertex: its `id`, `degree` and `component` (the smallest
    id in the component), plus that component's `n_vertices` and `n_edges`.
    """

    edges: DataFrame
    members: DataFrame
    most_edges: int

    @classmethod
    def of(cls, edges: DataFrame) -> "Components":
        """Find the components by randomized contraction (Boegeholz, Brand and Todor, 2020).

        In each pass every vertex takes the id with the lowest hash among itself and its
        neighbors. This shrinks a graph of any shape geometrically, including long paths. Once the
        remaining graph is small enough, it is solved in a single task.
        """
        labelings, remaining = [], edges
        for iteration in itertools.count():
            labelings.append(materialize(_label_by_min_hash(remaining, seed=iteration)))
            remaining, n_remaining = materialize_with_count(
                contract_edges(remaining.select("src", "dst"), labelings[-1])
                .filter("src != dst")
                .distinct()
            )
            if n_remaining <= COMPONENT_EDGES.of(edges):
                break

        remaining = remaining.withColumn("_all", lit(True))
        labels = map_groups(remaining, ["_all"], component_table, LABELS_SCHEMA)
        for pass_labels in reversed(labelings):
            labels = materialize(compose_labels(pass_labels, labels))
        sizes, metrics = materialize_with_metrics(
            labels.groupBy("label").agg(
                F.min("id").alias("component"),
                count("*").alias("n_vertices"),
                expr("sum(degree) div 2").alias("n_edges"),
            ),
            most_edges=F.max("n_edges"),
        )
        return cls(
            edges, labels.join(sizes, "label").drop("label"), metrics["most_edges"] or 0
        )

    @property
    def labels(self) -> DataFrame:
        """The components as a labeling."""
        return self.members.select("id", col("component").alias("label"))

    def by_size(
        self, max_edges: int | None = None
    ) -> tuple[DataFrame, DataFrame | None]:
        """Split the edges, with their component and its sizes, into components that fit in one task
        and larger ones. The second DataFrame is materialized, or None if every component fits.
        """
        if max_edges is None:
            max_edges = COMPONENT_EDGES.of(self.edges)
        sizes = self.members.select(
            col("id").alias("src"), "component", "n_vertices", "n_edges"
        )
        edges = self.edges.select("src", "dst").join(sizes, "src")
        if self.most_edges <= max_edges:
            return edges, None
        fits_in_task = col("n_edges") <= max_edges
        return edges.filter(fits_in_task), materialize(edges.filter(~fits_in_task))


@dataclass(frozen=True)
class Graph:
    """Vertices with an `id`, including isolated ones, and a materialized table of `n_edges` edges."""

    vertices: DataFrame
    edges: DataFrame
    n_edges: int

    @classmethod
    def from_edges(cls, vertices: DataFrame, edges: DataFrame) -> "Graph":
        """Build a graph from any edges with `src` < `dst`."""
        return cls(vertices, *materialize_with_count(edges.select("src", "dst")))

    @classmethod
    def from_ratings(
        cls, ratings: DataFrame, min_shared: int = MIN_SHARED_MOVIES
    ) -> "Graph":
        """Build the co-rating graph from all rows, regardless of rating value."""
        return cls.from_pairs(materialize(get_rated_pairs(ratings)), min_shared)

    @classmethod
    def from_pairs(
        cls, pairs: DataFrame, min_shared: int = MIN_SHARED_MOVIES
    ) -> "Graph":
        """Build the co-rating graph from a materialized table of distinct user-movie pairs."""
        vertices = pairs.select(col("user_id").alias("id")).distinct()
        return cls.from_edges(vertices, build_co_rating_edges(pairs, min_shared))

    @staticmethod
    def table_paths(path: str) -> list[str]:
        """Return the paths of a saved graph's vertex and edge tables."""
        return [f"{path.rstrip('/')}/{name}" for name in ("vertices", "edges")]

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Graph":
        """Read a graph written by `save`."""
        vertices_path, edges_path = cls.table_paths(path)
        edges = spark.read.schema("src long, dst long").parquet(edges_path)
        return cls(
            spark.read.schema("id long").parquet(vertices_path), edges, edges.count()
        )

    def save(self, path: str) -> None:
        """Write the vertex and edge tables, overwriting any existing graph."""
        for table, table_path in zip(
            (self.vertices, self.edges), self.table_paths(path)
        ):
            write_table(table, table_path)

    @functools.cached_property
    def components(self) -> Components:
        """The connected components with at least one edge."""
        return Components.of(self.edges)

    def size(self) -> DataFrame:
        """Return a single row with `n_vertices` and `n_edges`."""
        n_edges = lit(self.n_edges).cast("long").alias("n_edges")
        return self.vertices.agg(count("*").alias("n_vertices"), n_edges)

    def degrees(self) -> DataFrame:
        """Return every vertex with its `degree`."""
        counts = (
            symmetrize_edges(self.edges).groupBy("id").agg(count("*").alias("degree"))
        )
        return self.vertices.join(counts, "id", "left").fillna({"degree": 0})

    def component_members(self) -> DataFrame:
        """Return every vertex with its `component` and that component's `n_vertices`."""
        return self.vertices.join(self.components.members, "id", "left").select(
            "id",
            coalesce("component", "id").alias("component"),
            coalesce("n_vertices", lit(1)).alias("n_vertices"),
        )

    def completed(self, labels: DataFrame) -> DataFrame:
        """Return a materialized labeling of all vertices; those not in `labels` become singletons."""
        joined = self.vertices.join(labels, "id", "left")
        return materialize(joined.select("id", coalesce("label", "id").alias("label")))
