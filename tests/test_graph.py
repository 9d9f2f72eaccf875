"""Test in-task and join-based graph algorithms against reference implementations."""

import itertools
import random
from collections import Counter, defaultdict

import pytest

from tastemill.operators.graph import communities
from tastemill.operators.graph.louvain import detect_louvain_communities
from tastemill.operators.graph.structure import Graph
from tastemill.queries import graph as queries
from tastemill.queries.sql_parts import LATEST_HALF_STARS
from tests import brute
from tests.compare import assert_rows_equal, fetch_sql_rows

# Two triangles joined by a bridge, a 4-cycle with a leaf, and a single edge. Vertex 7 is isolated.
BRIDGED_TRIANGLES = [(1, 2), (1, 3), (2, 3), (3, 4), (4, 5), (4, 6), (5, 6)]
EDGES = [
    *BRIDGED_TRIANGLES,
    (10, 11),
    (11, 12),
    (12, 13),
    (10, 13),
    (-9, 12),
    (20, 5_000_000_000),
]
VERTICES = sorted({7, *itertools.chain(*EDGES)})

parametrize_execution_modes = pytest.mark.parametrize("component_edges", [1_000_000, 3])


def make_graph(spark, edges, vertices=None) -> Graph:
    ids = [(vertex,) for vertex in vertices or set(itertools.chain(*edges))]
    return Graph.from_edges(
        spark.createDataFrame(ids, "id long"),
        spark.createDataFrame(edges, "src long, dst long"),
    )


def make_planted_partition_edges(
    n_groups: int, group_size: int, p_in: float, p_out: float
) -> list[tuple[int, int]]:
    rng = random.Random(0)
    return [
        (a, b)
        for a, b in itertools.combinations(range(n_groups * group_size), 2)
        if rng.random() < (p_in if a // group_size == b // group_size else p_out)
    ]


@pytest.mark.parametrize("component_edges", [1_000_000, 0])
def test_connected_components_of_long_path_and_large_star(
    spark, lower_limits, component_edges
):
    lower_limits(COMPONENT_EDGES=component_edges)
    edges = (
        [(i, i + 1) for i in range(100, 400)]
        + [(1_000, i) for i in range(1_001, 1_300)]
        + EDGES
    )
    labels = brute.components({7, *itertools.chain(*edges)}, edges)
    sizes = Counter(labels.values())
    actual = make_graph(spark, edges, labels).component_members()
    assert_rows_equal(
        actual, [(vertex, label, sizes[label]) for vertex, label in labels.items()]
    )


def test_louvain_recovers_planted_communities(spark):
    edges = make_planted_partition_edges(5, 24, 0.5, 0.02)
    labels = dict(detect_louvain_communities(make_graph(spark, edges)).collect())
    true_labels = {vertex: vertex // 24 for vertex in labels}
    assert (
        brute.modularity(edges, labels) >= brute.modularity(edges, true_labels) - 0.01
    )
    assert labels == brute.components(
        labels, [(a, b) for a, b in edges if labels[a] == labels[b]]
    )


def test_join_based_louvain_matches_in_task_result_on_large_component(
    spark, lower_limits
):
    cycle_edges = [(n, n + 1) for n in range(1_000, 1_030)] + [(1_000, 1_030)]
    graph = make_graph(
        spark, make_planted_partition_edges(26, 20, 0.4, 0.002) + cycle_edges
    )
    in_task_result = detect_louvain_communities(graph, attempts=2).collect()
    lower_limits(COMPONENT_EDGES=20)
    assert_rows_equal(detect_louvain_communities(graph, attempts=2), in_task_result)


class TestOnOddTables:
    @pytest.fixture(scope="class")
    @classmethod
    def edges(cls, odd_tables):
        return [
            row[:2] for row in fetch_sql_rows(odd_tables, queries.CO_RATING_EDGES_SQL)
        ]

    @pytest.fixture(scope="class")
    @classmethod
    def labels(cls, odd_tables, edges):
        users = fetch_sql_rows(
            odd_tables, "SELECT DISTINCT user_id FROM half_star_ratings"
        )
        return brute.best_cut([user for (user,) in users], edges)

    @pytest.mark.parametrize(
        "query", [queries.edge_betweenness, queries.approx_edge_betweenness]
    )
    def test_betweenness_of_small_components_is_exact(
        self, spark, odd_tables, edges, query
    ):
        assert_rows_equal(
            query(spark, odd_tables),
            [(*e, s) for e, s in brute.betweenness(edges).items()],
        )

    def test_betweenness_communities(self, spark, odd_tables, edges, labels):
        modularity = float(brute.modularity(edges, labels))
        actual = queries.betweenness_communities(spark, odd_tables)
        assert_rows_equal(actual, [(*member, modularity) for member in labels.items()])

    @pytest.mark.parametrize(
        "query", [queries.approx_communities, queries.rescored_communities]
    )
    def test_modularity_meets_betweenness_baseline(
        self, spark, odd_tables, edges, labels, query
    ):
        rows = query(spark, odd_tables).collect()
        actual_labels = {row.user_id: row.community_id for row in rows}
        assert actual_labels.keys() == labels.keys()
        assert rows[0].modularity == pytest.approx(
            brute.modularity(edges, actual_labels)
        )
        assert rows[0].modularity >= brute.modularity(edges, labels) - 1e-9

    def test_community_report(self, spark, odd_tables, edges, labels):
        expected = []
        for line_no, label in enumerate(sorted(set(labels.values())), 1):
            members = sorted(user for user in labels if labels[user] == label)
            edge_counts = Counter(
                (labels[a] == label) + (labels[b] == label) for a, b in edges
            )
            line = ",".join(map(str, members))
            expected.append(
                (label, line_no, line, len(members), edge_counts[2], edge_counts[1])
            )
        assert_rows_equal(queries.community_report(spark, odd_tables), expected)

    def test_community_bridges(self, spark, odd_tables, edges, labels):
        bridges_by_pair = defaultdict(list)
        for (a, b), score in brute.betweenness(edges).items():
            if labels[a] != labels[b]:
                bridges_by_pair[tuple(sorted((labels[a], labels[b])))].append(
                    (a, b, score)
                )
        expected = [
            (
                *pair,
                len(bridges),
                *min(bridges, key=lambda edge: (-round(edge[2], 6), edge)),
            )
            for pair, bridges in bridges_by_pair.items()
        ]
        assert expected
        assert_rows_equal(queries.community_bridges(spark, odd_tables), expected)

    def test_community_favorites(self, spark, odd_tables, labels):
        sql = f"""
            WITH {LATEST_HALF_STARS},
            members (user_id, label) AS (VALUES {", ".join(map(str, labels.items()))})
            SELECT label,
                row_number() OVER (
                    PARTITION BY label ORDER BY avg(rating) DESC, count(*) DESC, movie_id) AS place,
                movie_id, title, count(*), avg(rating)
            FROM latest JOIN members USING (user_id) LEFT JOIN movies USING (movie_id)
            GROUP BY label, movie_id, title HAVING count(*) >= 3 QUALIFY place <= 5"""
        assert_rows_equal(
            queries.community_favorites(spark, odd_tables),
            fetch_sql_rows(odd_tables, sql),
        )
