"""Tests that the yearly backtest stores one row per rating, not a copy for each later year."""

import pyarrow.dataset as ds

from tastemill.plans import scratch
from tastemill.queries.neighbors import YEARLY_BACKTEST_SQL, yearly_backtest
from tests.compare import assert_matches_sql, fetch_sql_rows
from tests.test_circles import SMALL_BLOCK_LIMITS, write_community_tables


def test_scratch_tables_do_not_duplicate_history_per_year(
    spark, tmp_path_factory, monkeypatch
):
    folder = write_community_tables(tmp_path_factory.mktemp("in"))
    scratch_folder = tmp_path_factory.mktemp("kept")
    monkeypatch.setattr(scratch, "shared_folder", lambda _: str(scratch_folder))
    assert (
        assert_matches_sql(yearly_backtest(spark, folder), folder, YEARLY_BACKTEST_SQL)
        > 10
    )

    [(n_ratings,)] = fetch_sql_rows(folder, "SELECT count(*) FROM half_star_ratings")
    tables = [ds.dataset(path) for path in scratch_folder.glob("*/table-*")]
    row_counts = [
        table.count_rows() for table in tables if "rating" in table.schema.names
    ]
    assert n_ratings <= max(row_counts) <= 2 * n_ratings


def test_years_stay_isolated_with_popular_movies_and_heavy_users(
    spark, tmp_path, lower_limits
):
    folder = write_community_tables(tmp_path)
    lower_limits(**SMALL_BLOCK_LIMITS)
    assert (
        assert_matches_sql(yearly_backtest(spark, folder), folder, YEARLY_BACKTEST_SQL)
        > 10
    )
