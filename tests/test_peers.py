"""Tests for recommendations that use block-wise neighbor search."""

from tastemill.queries.neighbors import (
    NEIGHBOR_RECOMMENDATIONS_SQL,
    neighbor_recommendations,
)
from tests.compare import assert_matches_sql
from tests.test_circles import (
    SMALL_BLOCK_LIMITS,
    write_community_tables,
    forbid_co_occurrence_joins,
)


def test_neighbor_search_runs_in_tasks_without_co_occurrence_joins(
    spark, tmp_path, monkeypatch, lower_limits
):
    tables_dir = write_community_tables(tmp_path)
    forbid_co_occurrence_joins(monkeypatch)
    lower_limits(TASK_BYTES=5_000)
    actual = neighbor_recommendations(spark, tables_dir)
    assert assert_matches_sql(actual, tables_dir, NEIGHBOR_RECOMMENDATIONS_SQL) > 500


def test_neighbor_search_includes_popular_movies_and_heavy_users(
    spark, tmp_path, lower_limits
):
    tables_dir = write_community_tables(tmp_path)
    lower_limits(**SMALL_BLOCK_LIMITS, TASK_BYTES=20_000)
    actual = neighbor_recommendations(spark, tables_dir)
    assert assert_matches_sql(actual, tables_dir, NEIGHBOR_RECOMMENDATIONS_SQL) > 500
