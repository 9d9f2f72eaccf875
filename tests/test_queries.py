"""Test built-in queries against their reference SQL on regular, edge-case and empty tables."""

import sys

import pytest

from tastemill.operators import overlap
from tastemill.queries.catalog import all_queries
from tests.compare import assert_matches_sql

QUERIES = all_queries()
SQL = {
    name: sql
    for name, query in QUERIES.items()
    if (sql := getattr(sys.modules[query.__module__], f"{name.upper()}_SQL", None))
}

# Expected row counts for reports that always return a fixed set of rows.
FIXED_ROW_COUNTS = {
    "rating_integrity_audit": 2,
    "rating_matrix_summary": 2,
    "neighborhood_size_sweep": 5,
    "factor_parameter_search": 6,
    "misassigned_by_cluster_count": 6,
    "graph_size": 1,
    "segment_modularity": 4,
}


@pytest.mark.parametrize("name", SQL)
def test_matches_sql(spark, small_tables, side_by_side, name):
    def check(name):
        assert_matches_sql(QUERIES[name](spark, small_tables), small_tables, SQL[name])

    side_by_side(check, name)


@pytest.mark.parametrize("name", SQL)
def test_matches_sql_on_edge_cases_with_hot_key_splitting(
    spark, odd_tables, lower_limits, monkeypatch, side_by_side, name
):
    monkeypatch.setattr(overlap, "_withholding_pays", lambda *_: True)
    lower_limits(
        KEY_ROWS=25,
        CROWD_SIZE=9,
        TILE_ROWS=16,
        BASKET_ITEMS=4,
        MINING_CELLS=20,
        COMPONENT_EDGES=2,
    )

    def check(name):
        assert (
            assert_matches_sql(QUERIES[name](spark, odd_tables), odd_tables, SQL[name])
            > 0
        )

    side_by_side(check, name)


@pytest.mark.parametrize("name", QUERIES)
def test_empty_tables(spark, empty_tables, side_by_side, name):
    def check(name):
        assert len(
            QUERIES[name](spark, empty_tables).collect()
        ) == FIXED_ROW_COUNTS.get(name, 0)

    side_by_side(check, name)
