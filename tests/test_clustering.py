"""Check nearest neighbors and centroid linkage against brute-force pairwise comparison."""

import itertools
import math
import random
from collections import Counter, defaultdict
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest

from tastemill.kernels.linkage import merge_table
from tastemill.operators.clustering import clusters, embeddings, linkage, spatial
from tastemill.operators.clustering.embeddings import (
    find_approximate_neighbors,
    forest_leaves,
)
from tastemill.operators.clustering.linkage import cluster_all_points
from tastemill.operators.clustering.regions import assign_balanced_regions
from tastemill.operators.clustering.sweeps import Pass
from tastemill.plans.scratch import materialize
from tastemill.queries import clustering
from tastemill.queries.sql_parts import USABLE_SPECIMENS
from tests import brute
from tests.compare import assert_rows_equal, fetch_sql_rows

USABLE_EMBEDDINGS = """
    FROM embeddings
    WHERE len(embedding) = 64 AND len(list_filter(embedding, lambda x: isfinite(x))) = 64"""


def make_points_df(spark, points: dict):
    rows = [(point_id, [float(x) for x in point]) for point_id, point in points.items()]
    return materialize(spark.createDataFrame(rows, "id long, vector array<double>"))


@pytest.fixture(scope="module")
def plots(odd_tables):
    """Return each plot's points and species, keyed by specimen ID."""
    sql = f"""WITH {USABLE_SPECIMENS} SELECT plot_id, list((specimen_id, point, species))
        FROM usable WHERE plot_id IS NOT NULL GROUP BY 1"""
    return {
        plot: (
            {id_: point for id_, point, _ in rows},
            {id_: label for id_, _, label in rows},
        )
        for plot, rows in fetch_sql_rows(odd_tables, sql)
    }


def describe_clusters(points, species, k):
    """Yield each cluster's ID, members, label counts and majority label, ordered by ID."""
    assignments = brute.cut_tree(points, k)
    for cluster in sorted(set(assignments.values())):
        members = sorted(
            point_id for point_id in points if assignments[point_id] == cluster
        )
        counts = Counter(
            species[member] for member in members if species[member] is not None
        )
        yield cluster, members, counts, min(
            counts, key=lambda s: (-counts[s], s), default=None
        )


def test_merge_distances_can_decrease(spark):
    points = make_points_df(spark, {1: (0, 0), 2: (2, 0), 3: (1, 1.8), 4: (1, 10.6)})
    assert_rows_equal(
        linkage.compute_merge_history(points, 2),
        [(1, 1, 2, 2.0, 2), (2, 1, 3, 1.8, 3), (3, 1, 4, 10.0, 4)],
    )


@pytest.mark.parametrize("capacity", [1_000, 20])
def test_single_task_and_multi_pass_merges_match_brute_force(
    spark, odd_tables, plots, lower_limits, capacity
):
    lower_limits(LINKAGE_CLUSTERS=capacity)
    assert_rows_equal(
        clustering.plot_merge_history(spark, odd_tables),
        [
            (plot, *merge)
            for plot, (points, _) in plots.items()
            for merge in brute.linkage({id_: [point] for id_, point in points.items()})
        ],
    )


@pytest.mark.parametrize("capacity", [1_000, 28])
def test_plot_clusters_match_brute_force(
    spark, odd_tables, plots, lower_limits, capacity
):
    lower_limits(LINKAGE_CLUSTERS=capacity)
    assert_rows_equal(
        clustering.plot_clustering(spark, odd_tables),
        [
            (s, plot, c)
            for plot, (points, _) in plots.items()
            for s, c in brute.cut_tree(points, 3).items()
        ],
    )


def test_species_counts_and_majority_labels(spark, odd_tables, plots):
    assert_rows_equal(
        clustering.plot_cluster_species(spark, odd_tables),
        [
            (cluster, label, plot, n, len(members), majority_label)
            for plot, specimens in plots.items()
            for cluster, members, counts, majority_label in describe_clusters(
                *specimens, 3
            )
            for label, n in counts.items()
        ],
    )


def test_priority_list_breaks_majority_label_ties(spark):
    rows = [
        (1, "a", 2),
        (1, "b", 2),
        (1, "c", 2),
        (1, "d", 1),
        (1, None, 9),
        (2, None, 1),
    ]
    counts = spark.createDataFrame(rows, "cluster_id long, label string, n long")
    labels = clusters.assign_majority_labels(counts, priority=["d", "c", "b"])
    assert_rows_equal(labels, [(1, 16, "c", 5), (2, 1, None, 0)])


def test_error_metrics_by_cluster_count(spark, odd_tables, plots):
    expected = []
    for k in range(1, 7):
        n_clusters, n_errors, sse = 0, 0, 0.0
        for points, species in plots.values():
            for _, members, counts, label in describe_clusters(points, species, k):
                centroid = brute.centroid([points[member] for member in members])
                sse += sum(
                    math.dist(points[member], centroid) ** 2 for member in members
                )
                n_clusters = n_clusters + 1
                n_errors = n_errors + counts.total() - counts[label]
        expected.append((k, n_clusters, n_errors, sse))
    assert_rows_equal(
        clustering.misassigned_by_cluster_count(spark, odd_tables), expected
    )


@pytest.mark.parametrize("key_rows", [1_000, 20])
def test_text_report(spark, odd_tables, plots, lower_limits, key_rows):
    lower_limits(KEY_ROWS=key_rows)
    expected = []
    for plot, (points, species) in plots.items():
        lines, n_errors = [], 0
        for _, members, counts, label in describe_clusters(points, species, 3):
            lines.append(f"cluster {label or ''}")
            for member in members:
                values = [f"{x * (1 + 1e-12) + 0.0:.1f}" for x in points[member]]
                lines.append(f"({','.join(values)},{species[member] or ''})")
            lines += [f"Number of points in this cluster: {len(members)}", ""]
            n_errors += counts.total() - counts[label]
        lines.append(f"Number of points assigned to wrong cluster: {n_errors}")
        expected += [(plot, *numbered_line) for numbered_line in enumerate(lines, 1)]
    assert_rows_equal(clustering.cluster_text_report(spark, odd_tables), expected)


def test_silhouette_scores(spark, odd_tables, plots, lower_limits):
    lower_limits(TILE_ROWS=16)
    expected = []
    for plot, (points, _) in plots.items():
        assignments = brute.cut_tree(points, 3)
        for point_id, own_cluster in assignments.items():
            distances = defaultdict(list)
            for other in points.keys() - {point_id}:
                distances[assignments[other]].append(
                    math.dist(points[point_id], points[other])
                )
            means = {cluster: np.mean(values) for cluster, values in distances.items()}
            a = means.pop(own_cluster, None)
            b = min(means.values(), default=0)
            score = 0.0 if a is None or not max(a, b) else (b - a) / max(a, b)
            expected.append((point_id, plot, own_cluster, score))
    assert_rows_equal(clustering.cluster_silhouettes(spark, odd_tables), expected)


@pytest.mark.parametrize("seed, capacity", [(0, 5_000), (1, 20_000)])
def test_overlapping_gaussian_clusters_match_brute_force(
    spark, lower_limits, seed, capacity
):
    lower_limits(LINKAGE_CLUSTERS=capacity)
    centers = np.array(
        [[5.0, 3.4, 1.5, 0.2], [5.9, 2.8, 4.3, 1.3], [6.6, 3.0, 5.6, 2.0]]
    )
    noise = np.random.default_rng(seed).normal(size=(6_000, 4)) * 0.35
    points = (centers[np.arange(6_000) % 3] + noise).round(4)
    result = cluster_all_points(make_points_df(spark, dict(enumerate(points))), 4, 3)
    assert_rows_equal(
        result.select("id", "cluster_id"),
        enumerate(brute.cut_tree_without_ties(points, 3)),
    )


@pytest.mark.parametrize("counts", [(1, 2, 4), (50,)])
def test_dendrogram_cuts_after_and_within_distributed_passes(
    spark, lower_limits, counts
):
    lower_limits(LINKAGE_CLUSTERS=40)
    coordinates = np.random.default_rng(3).uniform(size=(48, 2)).round(3).tolist()
    points = dict(enumerate(coordinates + coordinates[:9]))
    result = linkage.cluster_by_group(make_points_df(spark, points), 2, [], counts)
    expected = [
        (id_, k, root)
        for k in counts
        for id_, root in brute.cut_tree(points, k).items()
    ]
    assert_rows_equal(result.drop("vector"), expected)


@pytest.fixture
def passes(monkeypatch) -> list[Pass]:
    """Record the linkage passes run during a test."""
    recorded, over = [], Pass.over
    monkeypatch.setattr(
        Pass, "over", lambda *args: recorded.append(over(*args)) or recorded[-1]
    )
    return recorded


def test_conflicting_region_merges_trigger_another_sweep(spark, lower_limits, passes):
    """For evenly spaced points on a line, the merged pairs depend on where the line starts."""
    lower_limits(LINKAGE_CLUSTERS=40)
    points = {point_id: [point_id] for point_id in range(50)}
    history = linkage.compute_merge_history(make_points_df(spark, points), 1)
    assert_rows_equal(
        history, brute.linkage({id_: [point] for id_, point in points.items()})
    )
    assert passes[0].n_sweeps > 1


def test_task_size_stays_within_limit_on_lattice(spark, lower_limits, passes):
    lower_limits(LINKAGE_CLUSTERS=800)
    points = (np.array(list(itertools.product(range(6), repeat=4))) / 10).tolist()
    history = linkage.compute_merge_history(
        make_points_df(spark, dict(enumerate(points))), 4
    )
    table = pa.table(
        {"id": range(len(points)), "vector": points, "size": [1] * len(points)}
    )
    assert_rows_equal(
        history, [row.values() for row in merge_table([], table).to_pylist()]
    )
    assert max(linkage_pass.largest_task for linkage_pass in passes) <= 800


def test_regions_respect_capacity_and_group_boundaries_at_any_density(spark):
    scales = np.repeat([1e-6, 1.0, 1e307], [2_000, 990, 10])[:, None]
    coordinates = np.random.default_rng(0).normal(size=(len(scales), 3)) * scales
    points = make_points_df(spark, dict(enumerate(coordinates)))
    weighted = points.selectExpr("*", "id % 4 + 1 AS load", "id % 100 = 0 AS plot")
    regions = (
        assign_balanced_regions(weighted, 3, ["plot"], 80, seed=1)
        .toPandas()
        .groupby("region")
    )
    assert regions.size().sum() == 3_000 and regions["plot"].nunique().max() == 1
    assert regions["load"].sum().max() <= 80 < 2 * regions["load"].sum().mean()


@pytest.mark.parametrize("capacity", [1_000, 64])
def test_full_table_clustering_matches_brute_force(spark, lower_limits, capacity):
    lower_limits(LINKAGE_CLUSTERS=capacity)
    rng = random.Random(5)
    centers = [(0, 0), (9, 1), (4, 12)]
    points = {
        id_: [round(rng.gauss(x, 1), 1) for x in centers[id_ % 3]] for id_ in range(160)
    }
    points[-1] = [1e9, 0.0]
    result = cluster_all_points(make_points_df(spark, points), 2, 4).select(
        "id", "cluster_id"
    )
    assert_rows_equal(result, brute.cut_tree(points, 4).items())


@pytest.mark.parametrize("capacity", [1_000, 8])
def test_duplicate_points_stay_separate_when_needed_for_k_clusters(
    spark, lower_limits, capacity
):
    lower_limits(LINKAGE_CLUSTERS=capacity)
    points = {point_id: [point_id % 2] for point_id in range(20)}
    result = cluster_all_points(make_points_df(spark, points), 1, 4).select(
        "id", "cluster_id"
    )
    assert_rows_equal(result, brute.cut_tree(points, 4).items())


def test_nearest_neighbors_at_very_different_densities(spark):
    rng = np.random.default_rng(2)
    scales = np.repeat([1e-4, 1.0, 1e5], [300, 300, 3])[:, None]
    coordinates = rng.normal(size=(len(scales), 5)) * scales
    coordinates[:100] = coordinates[0]
    distances = np.linalg.norm(coordinates[:, None] - coordinates, axis=2).round(9)
    np.fill_diagonal(distances, np.inf)
    result = spatial.find_nearest_neighbors(
        make_points_df(spark, dict(enumerate(coordinates))), 5
    )
    expected = zip(
        range(len(scales)), distances.argmin(1).tolist(), distances.min(1).tolist()
    )
    assert_rows_equal(result.drop("vector"), expected)


def test_distances_that_overflow_double_are_infinite(spark):
    points = make_points_df(spark, {1: [0], 2: [1], 3: [1.7e308], 4: [-1.7e308]})
    assert_rows_equal(
        spatial.find_nearest_neighbors(points, 1).drop("vector"),
        [(1, 2, 1.0), (2, 1, 1.0), (3, 1, math.inf), (4, 1, math.inf)],
    )


def test_single_point_has_no_neighbor(spark):
    assert_rows_equal(
        spatial.find_nearest_neighbors(make_points_df(spark, {7: [1]}), 1),
        [(7, [1.0], None, None)],
    )


def test_label_hierarchy_weights_groups_by_size(spark, odd_tables):
    sql = f"SELECT label, list(embedding) {USABLE_EMBEDDINGS} AND label IS NOT NULL GROUP BY 1"
    expected = brute.linkage(dict(fetch_sql_rows(odd_tables, sql)))
    assert_rows_equal(clustering.embedding_label_hierarchy(spark, odd_tables), expected)


def assert_neighbor_recall(neighbors_df, vectors: dict) -> None:
    index_by_id = {vec_id: position for position, vec_id in enumerate(vectors)}
    coordinates = np.array(list(vectors.values()))
    neighbors_by_id = {vec_id: [] for vec_id in vectors}
    for vec_id, _, neighbor, distance in sorted(neighbors_df.collect()):
        neighbors_by_id[vec_id].append((distance, neighbor))
    hits = 0
    for vec_id, neighbors in neighbors_by_id.items():
        exact_dists = np.linalg.norm(
            coordinates - coordinates[index_by_id[vec_id]], axis=1
        )
        assert (
            neighbors == sorted(neighbors)
            and len({n for _, n in neighbors} - {vec_id}) == 5
        )
        assert all(
            math.isclose(distance, exact_dists[index_by_id[n]])
            for distance, n in neighbors
        )
        hits += sum(
            distance <= np.sort(exact_dists)[5] + 1e-12 for distance, _ in neighbors
        )
    assert hits >= 0.9 * 5 * len(vectors)


def test_approximate_neighbors_with_duplicate_and_invalid_vectors(spark, odd_tables):
    vectors = dict(
        fetch_sql_rows(odd_tables, f"SELECT vec_id, embedding {USABLE_EMBEDDINGS}")
    )
    assert_neighbor_recall(
        clustering.approx_embedding_neighbors(spark, odd_tables), vectors
    )


@pytest.mark.parametrize("separation", [0, 5])
def test_recall_on_clustered_and_unclustered_data(
    spark, lower_limits, monkeypatch, separation
):
    lower_limits(BLOCK_VECTORS=100)
    monkeypatch.setattr(embeddings, "LEAF_VECTORS", 128)
    rng = np.random.default_rng(0)
    centers = rng.normal(size=(20, 32)) * separation
    vectors = dict(
        enumerate(centers[rng.integers(20, size=1_500)] + rng.normal(size=(1_500, 32)))
    )
    assert_neighbor_recall(
        find_approximate_neighbors(make_points_df(spark, vectors)), vectors
    )


def test_nn_descent_needs_no_extra_trees_on_low_rank_data(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "LEAF_VECTORS", 64)
    forest_spy = mock.Mock(wraps=forest_leaves)
    monkeypatch.setattr(embeddings, "forest_leaves", forest_spy)
    rng = np.random.default_rng(1)
    vectors = dict(enumerate(rng.normal(size=(3_000, 12)) @ rng.normal(size=(12, 64))))
    assert_neighbor_recall(
        find_approximate_neighbors(make_points_df(spark, vectors)), vectors
    )
    assert forest_spy.call_count == 1


def test_leaf_size_is_bounded_regardless_of_input_size(spark):
    vector = "transform(sequence(1, 16), i -> xxhash64(id, i) / pow(2, 63) + id % 3 * 9) AS vector"
    for n in (2_000, 40_000):
        points = materialize(spark.range(n).selectExpr("id", vector))
        leaves = (
            forest_leaves(points, n, range(1), 200).groupBy("bucket").count().collect()
        )
        sizes = [size for _, size in leaves]
        assert sum(sizes) == n and max(sizes) <= 200
