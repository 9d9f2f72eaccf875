"""Test the in-task kernels on generated inputs. No Spark session is required."""

import itertools
import subprocess
import sys
from unittest import mock

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import cloudpickle

from tastemill.kernels import communities, graphs, itemsets, linkage
from tests import brute
from tests.compare import assert_rows_equal

hypothesis_settings = settings(
    max_examples=150, deadline=None, derandomize=True, database=None
)
any_edge = st.sampled_from(list(itertools.combinations(range(-2, 8), 2)))
edge_lists = st.lists(any_edge, min_size=1, max_size=18, unique=True)


def make_edge_table(edges, **constants) -> pa.Table:
    return pa.Table.from_pylist([{"src": a, "dst": b, **constants} for a, b in edges])


def rows(table: pa.Table) -> list[tuple]:
    return [tuple(row.values()) for row in table.to_pylist()]


def make_conditional_database(
    weighted_baskets, support: int, skipped_items: set
) -> pa.Table:
    header = {
        "prefix": [-1],
        "optional": [],
        "min_support": 3,
        "support": support,
        "weight": 0,
    }
    table = pa.Table.from_pylist(
        [header, *({"support": 0, "weight": w} for _, w in weighted_baskets)]
    )
    for name, set_op in (("passed", set.intersection), ("tail", set.difference)):
        item_lists = [
            [],
            *(list(set_op(items, skipped_items)) for items, _ in weighted_baskets),
        ]
        table = table.append_column(name, pa.array(item_lists, pa.list_(pa.int64())))
    return table


def mine_families(
    weighted_baskets, support: int, skipped_items: set, closed: bool
) -> list[tuple]:
    batches = itemsets.mine_projection(
        [], closed, make_conditional_database(weighted_baskets, support, skipped_items)
    )
    return [row for batch in batches for row in rows(batch)]


def vertices(edges) -> list[int]:
    return sorted(set(itertools.chain(*edges)))


@hypothesis_settings
@given(
    st.lists(
        st.tuples(st.sets(st.integers(0, 6), min_size=1), st.integers(1, 3)), min_size=1
    )
)
def test_projected_mining(weighted_baskets):
    baskets = [tail | {-1} for tail, w in weighted_baskets for _ in range(w)] + [
        {-1}
    ] * 2
    expected = {s: n for s, n in brute.frequent_itemsets(baskets, 3).items() if -1 in s}
    actual = [
        (tuple(sorted([*items, *subset])), support)
        for items, optional, support, _ in mine_families(
            weighted_baskets, len(baskets), set(), closed=False
        )
        for size in range(len(optional) + 1)
        for subset in itertools.combinations(optional, size)
    ]
    assert_rows_equal(actual, expected.items())

    expected_closed = [
        row for row in brute.closed_itemsets(baskets, 3) if not {0, 1} & set(row[0])
    ]
    actual = mine_families(weighted_baskets, len(baskets), {0, 1}, closed=True)
    assert_rows_equal(
        [(sorted(items + optional), *rest) for items, optional, *rest in actual],
        expected_closed,
    )


def test_mine_projection_yields_families_in_batches():
    leave_one_out = [(set(range(30)) - {n}, 1) for n in range(30)]
    assert (
        len(
            next(
                itemsets.mine_projection(
                    [], False, make_conditional_database(leave_one_out, 30, set())
                )
            )
        )
        < 20_000
    )


@hypothesis_settings
@given(
    st.lists(
        st.tuples(*[st.integers(0, 4)] * 2, st.integers(1, 3)), min_size=1, max_size=14
    )
)
def test_linkage_with_ties(weighted_points):
    clusters = {
        -i: [[x / 10, y / 10]] * size for i, (x, y, size) in enumerate(weighted_points)
    }
    table = pa.Table.from_pylist(
        [
            {"id": cluster_id, "vector": points[0], "size": len(points)}
            for cluster_id, points in clusters.items()
        ]
    )
    expected = brute.linkage(clusters)
    for leaf_size, rebuild_threshold, max_distance in itertools.product(
        (2, 99), (0, 1), (0, 0.1, 0.15, 0.3, np.inf)
    ):
        with mock.patch.multiple(
            linkage, _LEAF_POINTS=leaf_size, _REBUILD_BELOW=rebuild_threshold
        ):
            actual = linkage.merge_table([], table, max_distance)
        n_merges = next(
            (n for n, merge in enumerate(expected) if merge[3] > max_distance + 1e-10),
            None,
        )
        assert_rows_equal(rows(actual), expected[:n_merges])


def test_linkage_search_count_is_linear_on_mixed_scale_data():
    rng = np.random.default_rng(0)
    noise = rng.normal(size=(1_500, 4)) * rng.choice([0, 1e-7, 1e5], (1_500, 1))
    points = rng.normal(size=(300, 4)).repeat(5, axis=0) + noise
    table = pa.table({"id": range(1_500), "vector": list(points), "size": [1] * 1_500})
    spy_kwargs = {"autospec": True, "side_effect": linkage._CentroidIndex.partners}
    with mock.patch.object(
        linkage._CentroidIndex, "partners", **spy_kwargs
    ) as search_spy:
        assert len(linkage.merge_table([], table)) == 1_499
    assert search_spy.call_count < 2 * 1_500


@hypothesis_settings
@given(edge_lists)
def test_components_and_betweenness(edges):
    labels = dict(rows(graphs.component_table(make_edge_table(edges))))
    assert labels == brute.components(vertices(edges), edges)
    ids, src, dst = graphs.index_edges(make_edge_table(edges))
    scores, max_hops = graphs.CsrGraph(len(ids), src, dst).betweenness(
        np.arange(len(ids))
    )
    np.testing.assert_allclose(scores, list(brute.betweenness(edges).values()))
    assert max_hops == max(max(brute.shortest_paths(edges, v).values())[0] for v in ids)


@hypothesis_settings
@given(edge_lists, st.sampled_from([0.75, 1.0]))
def test_rescoring(edges, threshold_ratio):
    component_labels = brute.components(vertices(edges), edges)
    actual = {}
    for component in set(component_labels.values()):
        component_edges = [
            edge for edge in edges if component_labels[edge[0]] == component
        ]
        actual.update(
            rows(
                communities.rescoring_table(
                    len(edges), threshold_ratio, make_edge_table(component_edges)
                )
            )
        )
    assert actual == brute.rescored_cut(vertices(edges), edges, threshold_ratio)


@hypothesis_settings
@given(edge_lists)
def test_louvain_communities_are_connected_with_modularity_near_best_cut(edges):
    labels = dict(
        rows(communities.louvain_table(len(edges), 8, make_edge_table(edges)))
    )
    assert labels == brute.components(
        labels, [(a, b) for a, b in edges if labels[a] == labels[b]]
    )
    best_cut_labels = brute.best_cut(vertices(edges), edges)
    assert (
        brute.modularity(edges, labels)
        >= brute.modularity(edges, best_cut_labels) - 0.02
    )


def test_pickled_kernels_run_without_package_installed(tmp_path):
    script = "import pickle, sys; run, group = pickle.load(sys.stdin.buffer); run(1, 1, group)"
    payload = cloudpickle.dumps(
        (communities.rescoring_table, make_edge_table([(1, 2)]))
    )
    subprocess.run(
        [sys.executable, "-I", "-c", script], input=payload, cwd=tmp_path, check=True
    )
