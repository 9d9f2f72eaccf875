"""Reference checks for spanning forests, Euler tours, biconnected components and cut hierarchy."""

import itertools
import random

import pytest

from tastemill.cli import main
from tastemill.queries import graph as queries
from tests import brute
from tests.compare import assert_rows_equal, fetch_sql_rows
from tests.files import read_lines
from tests.test_graph import EDGES, VERTICES, make_graph


def make_block_edges(seed: int, n_blocks: int) -> list[tuple[int, int]]:
    """Generate the edges of a graph of bridges, cycles and cliques with random vertex IDs.

    Each new block shares one vertex with an earlier block.
    """
    rng, edges, n = random.Random(seed), [], 1
    for size in rng.choices([2, 2, 2, 3, 4, 5, 6], k=n_blocks):
        block = [rng.randrange(n), *range(n, n + size - 1)]
        is_cycle = size > 3 and rng.random() < 0.7
        edges += (
            zip(block, block[1:] + block[:1])
            if is_cycle
            else itertools.combinations(block, 2)
        )
        n += size - 1
    vertex_ids = rng.sample(range(1_000 * seed - 500, 1_000 * seed + 500), n)
    return [tuple(sorted((vertex_ids[a], vertex_ids[b]))) for a, b in edges]


BLOCK_EDGES = [edge for seed in range(12) for edge in make_block_edges(seed, seed + 1)]
MEMBERS = sorted({2**40, *itertools.chain(*BLOCK_EDGES)})


def test_cli_writes_requested_level_from_saved_hierarchy(spark, tmp_path):
    graph_path, hierarchy_path, output_path = (
        tmp_path / name for name in ("graph", "stored", "out")
    )
    make_graph(spark, EDGES, VERTICES).save(str(graph_path))
    main(["hierarchy", str(graph_path), str(hierarchy_path)], spark)
    small_components = ["7", "20,5000000000"]
    for options, expected_lines in {
        (): ["-9,10,11,12,13", "1,2,3", "4,5,6", *small_components],
        ("--communities", "1"): ["-9,10,11,12,13", "1,2,3,4,5,6", *small_components],
        ("--communities", "99"): list(map(str, VERTICES)),
    }.items():
        main(["level", str(hierarchy_path), str(output_path), *options], spark)
        assert read_lines(output_path) == expected_lines


def test_cut_users_and_hierarchy_match_brute_force_on_edge_case_tables(
    spark, odd_tables
):
    edges = [row[:2] for row in fetch_sql_rows(odd_tables, queries.CO_RATING_EDGES_SQL)]
    users = [row[0] for row in fetch_sql_rows(odd_tables, queries.GRAPH_VERTICES_SQL)]
    assert_rows_equal(
        queries.graph_cut_users(spark, odd_tables), brute.cut_vertices(users, edges)
    )
    scores = {edge: round(score, 6) for edge, score in brute.betweenness(edges).items()}
    levels = [metrics for metrics, _ in brute.community_hierarchy(users, scores)]
    assert_rows_equal(queries.community_hierarchy(spark, odd_tables), levels)
