"""Modularity-based community detection at near-linear cost, for graphs too large for betweenness.

This is the Louvain method (Blondel et al., 2008) with simultaneous moves: vertices move to their
best neighboring community until convergence, the communities are contracted and solved recursively,
and a final round of local moves refines the result. A component that fits in one task is solved
locally, and a larger one with joins. All random choices are hashes of vertex ids, so both code paths
give the same communities.
"""

import functools
import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    expr,
    lit,
    max_by,
    struct,
    when,
    xxhash64,
)

from tastemill.kernels.communities import louvain_table, moving_turn
from tastemill.operators.graph.modularity import edge_tallies, modularity_terms
from tastemill.operators.graph.structure import (
    LABELS_SCHEMA,
    Components,
    Graph,
    symmetrize_edges,
    contract_edges,
    compose_labels,
    with_endpoint_labels,
)
from tastemill.plans.groups import map_groups
from tastemill.plans.scratch import materialize, materialize_with_metrics
from tastemill.plans.skew import HotKeys, explode_shards, hash_shard


def detect_louvain_communities(graph: Graph, attempts: int = 8) -> DataFrame:
    """Return a materialized labeling that assigns every vertex to a connected community.

    Each component keeps the best of `attempts` independent runs. Extra runs help most on small
    graphs, where one bad move costs the most modularity; the work is proportional to `attempts`.
    """
    if attempts < 1:
        raise ValueError("attempts must be at least 1")
    small_components, large_components = graph.components.by_size()
    kernel = functools.partial(louvain_table, graph.n_edges, attempts)
    labels = map_groups(small_components, ["component"], kernel, LABELS_SCHEMA)
    if large_components is not None:
        internal_edges = _best_attempt_internal_edges(
            large_components, graph.n_edges, attempts
        )
        labels = labels.unionByName(Components.of(internal_edges).labels)
    return graph.completed(labels)


def _best_attempt_internal_edges(
    edges: DataFrame, n_edges: int, attempts: int
) -> DataFrame:
    """Run all attempts at once on salted graph copies; return each component's best internal edges."""

    def salted_id(endpoint: str) -> Column:
        return xxhash64(endpoint, col("attempt").cast("long"))

    replicated = materialize(
        edges.select("component", "src", "dst", struct("src", "dst").alias("edge"))
        .withColumn("attempt", explode_shards(lit(attempts)))
        .withColumns(
            {"src": salted_id("src"), "dst": salted_id("dst"), "weight": lit(1.0)}
        )
    )
    labels = _run_louvain(replicated.select("src", "dst", "weight"), n_edges)
    keys = ["component", "attempt"]
    terms = (
        edge_tallies(replicated, labels, *keys)
        .groupBy(*keys)
        .agg(*modularity_terms(n_edges))
    )
    best_attempt = max_by("attempt", struct(expr("reward - penalty"), -col("attempt")))
    selected = materialize(
        terms.groupBy("component").agg(best_attempt.alias("attempt"))
    )
    internal_edges = with_endpoint_labels(
        replicated.join(selected, keys), labels
    ).filter("src_label = dst_label")
    return materialize(internal_edges.select("edge.*"))


def _run_louvain(edges: DataFrame, n_edges: int) -> DataFrame:
    """Label the vertices of a weighted graph; the resulting communities may be disconnected."""
    adjacency = symmetrize_edges(edges, "weight")
    volumes = adjacency.groupBy("id").agg(F.sum("weight").alias("volume"))
    labels = _run_local_moves(
        adjacency, volumes.withColumn("label", col("id")), n_edges
    )
    if labels.filter("id != label").isEmpty():
        return labels
    contracted = (
        contract_edges(edges, labels)
        .groupBy("src", "dst")
        .agg(F.sum("weight").alias("weight"))
    )
    return _run_local_moves(
        adjacency,
        compose_labels(labels, _run_louvain(materialize(contracted), n_edges)),
        n_edges,
    )


def _run_local_moves(adjacency: DataFrame, state: DataFrame, n_edges: int) -> DataFrame:
    """Move vertices (`id`, `volume`, `label`) to the highest-gain community until convergence."""
    is_current = col("option") == col("label")
    other_volume = col("total") - when(is_current, col("volume")).otherwise(0.0)
    gain = col("pull") * (2.0 * n_edges) - col("volume") * other_volume
    best_label = F.max(struct(gain, is_current, "option"))["option"].alias("best")

    state = materialize(state)
    hot_keys = HotKeys.find(adjacency, "neighbor")
    for seed, active_shard, n_shards in map(moving_turn, itertools.count()):
        community_volumes = materialize(
            state.groupBy("label").agg(F.sum("volume")).toDF("option", "total")
        )
        neighbor_labels = state.select("id", "label").toDF("neighbor", "option")
        link_weights = (
            hot_keys.join(adjacency.filter("id != neighbor"), neighbor_labels)
            .select("id", "option", "weight")
            .union(state.select("id", "label", lit(0.0)))
            .groupBy("id", "option")
            .agg(F.sum("weight").alias("pull"))
        )
        best_moves = (
            HotKeys.find(community_volumes, "option", size=F.max("total").cast("long"))
            .join(link_weights, community_volumes)
            .join(state, "id")
            .groupBy("id", "volume", "label")
            .agg(best_label)
        )
        can_move = (
            hash_shard(lit(n_shards), "id", lit(seed).cast("long")) == active_shard
        )
        updates = {
            "label": when(can_move, col("best")).otherwise(col("label")),
            "restless": col("best") != col("label"),
        }
        state, metrics = materialize_with_metrics(
            best_moves.withColumns(updates), n=count_if("restless")
        )
        state = state.select("id", "volume", "label")
        if not metrics["n"]:
            return state
