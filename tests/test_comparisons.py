"""Check the comparison reports against the reference SQL for each method."""

import pytest

from tastemill.operators.prediction.evaluation import compute_ranking_metrics
from tastemill.queries import comparisons, neighbors
from tastemill.queries.sql_parts import HOLDOUT
from tests.compare import assert_rows_equal, fetch_sql_rows
from tests.odd_tables import write_tables


def test_predictors_are_scored_on_the_same_ratings(spark, small_tables):
    report = {
        row[0]: row[1:]
        for row in comparisons.predictor_comparison(spark, small_tables).collect()
    }
    assert len(report) == 7 and len({n_pairs for n_pairs, *_ in report.values()}) == 1
    sql_by_predictor = {
        "user_neighbors": neighbors.NEIGHBOR_PREDICTIONS_SQL,
        "legacy_neighbors": neighbors.LEGACY_NEIGHBOR_PREDICTIONS_SQL,
        "movie_neighbors": neighbors.MOVIE_BASED_PREDICTIONS_SQL,
    }
    for predictor, predictions_sql in sql_by_predictor.items():
        sql = f"""
            SELECT count(*), sqrt(avg(e * e)), avg(abs(e)), avg(e)
            FROM (
                SELECT prediction - rating AS e
                FROM ({predictions_sql}) NATURAL JOIN (WITH {HOLDOUT} SELECT * FROM test))"""
        assert_rows_equal([report[predictor]], fetch_sql_rows(small_tables, sql))
    rmse = {predictor: metrics[1] for predictor, metrics in report.items()}
    assert rmse["user_neighbors"] < min(rmse["legacy_neighbors"], rmse["movie_mean"])


def test_ranking_metrics(spark):
    rows = [
        ("a", 1, 10, 1),
        ("a", 1, 11, 2),
        ("a", 2, 10, 1),
        ("a", 2, 12, 2),
        ("b", 1, 12, 1),
    ]
    rankings = spark.createDataFrame(
        rows, "by string, user_id long, movie_id long, movie_rank int"
    )
    relevant = spark.createDataFrame(
        [(1, 11), (2, 10), (3, 10)], "user_id long, movie_id long"
    )
    assert_rows_equal(
        compute_ranking_metrics(rankings, relevant, "by"),
        [("a", 2, 3, 2, 0.5, 1.5), ("b", 1, 1, 0, 0.0, None)],
    )


def test_recommenders_use_only_training_ratings(spark, odd_tables, tmp_path):
    train = fetch_sql_rows(odd_tables, f"WITH {HOLDOUT} SELECT *, 0 FROM train")
    relevant = fetch_sql_rows(
        odd_tables,
        f"WITH {HOLDOUT} SELECT user_id, movie_id FROM test WHERE rating >= 4",
    )
    folder = write_tables(tmp_path, {"half_star_ratings": train})
    recommendations = fetch_sql_rows(folder, neighbors.NEIGHBOR_RECOMMENDATIONS_SQL)
    n_hits = sum((user, movie) in relevant for user, _, movie, _ in recommendations)

    report = {
        row[0]: row
        for row in comparisons.recommender_comparison(spark, odd_tables).collect()
    }
    assert report["neighbors"].n_hits == n_hits > 0 and report["factors"].n_hits > 0
    assert report["neighbors"].precision == pytest.approx(n_hits / len(recommendations))
