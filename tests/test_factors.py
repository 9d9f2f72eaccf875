"""Factor model tests: held-out accuracy, save/load round trips, and agreement with NumPy."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, median

from tastemill.functions.stats import rmse
from tastemill.operators.prediction.evaluation import compute_prediction_errors
from tastemill.operators.prediction.factors import FactorModel, FactorSettings
from tastemill.operators.prediction.top_scores import recommend_top_movies
from tastemill.queries import factors
from tastemill.queries.inputs import load_holdout
from tastemill.queries.sql_parts import HOLDOUT, LATEST_STARS
from tests.compare import assert_rows_equal, fetch_sql_rows


@pytest.fixture(scope="module")
def vectors(spark, odd_tables):
    """Return the factor vectors trained on `odd_tables`, keyed by entity type and ID."""
    by_entity = {"user": {}, "movie": {}}
    for entity, entity_id, _, *vector in factors.factor_model_training(
        spark, odd_tables
    ).collect():
        by_entity[entity][entity_id] = np.array(vector)
    return by_entity


def test_model_is_reproducible_after_repartition_and_reload(
    spark, odd_tables, tmp_path
):
    train = load_holdout(spark, odd_tables).train
    settings = FactorSettings(rank=3, seed=4)
    model = FactorModel.train(train, settings)
    FactorModel.train(train.repartition(5), settings).save(str(tmp_path))
    loaded = FactorModel.load(spark, str(tmp_path))
    assert loaded.settings == settings
    assert_rows_equal(loaded.vectors, model.vectors)
    counts_sql = f"""WITH {HOLDOUT} SELECT 'user', user_id, count(*) FROM train GROUP BY 2
        UNION ALL SELECT 'movie', movie_id, count(*) FROM train GROUP BY 2"""
    assert_rows_equal(
        model.vectors.drop("vector"), fetch_sql_rows(odd_tables, counts_sql)
    )


def test_cold_start_falls_back_to_movie_mean_then_default(spark, odd_tables, vectors):
    pairs_sql = (
        f"WITH {HOLDOUT} SELECT * FROM pairs LEFT JOIN movie_means USING (movie_id)"
    )
    expected = []
    for user, movie, mean in fetch_sql_rows(odd_tables, pairs_sql):
        if mean is None:
            expected.append((user, movie, 2.5, "default"))
        elif user in vectors["user"]:
            expected.append(
                (user, movie, vectors["user"][user] @ vectors["movie"][movie], "model")
            )
        else:
            expected.append((user, movie, mean, "movie_mean"))
    assert len({row[-1] for row in expected}) == 3
    assert_rows_equal(factors.factor_predictions(spark, odd_tables), expected)


def test_model_outperforms_movie_mean_baseline_on_holdout(spark, medium_tables):
    report = {
        row.source: row
        for row in factors.factor_error_report(spark, medium_tables).collect()
    }
    assert all(sum(row[2:7]) == row.n_pairs for row in report.values())
    model_metrics = report.pop("model")
    assert model_metrics.rmse < 0.9 * model_metrics.baseline_rmse
    assert report and all(
        row.rmse == pytest.approx(row.baseline_rmse) for row in report.values()
    )


def test_train_and_test_errors_are_below_movie_mean_baseline(spark, medium_tables):
    holdout = load_holdout(spark, medium_tables)
    model = FactorModel.train(holdout.train)
    error = col("error")
    baseline_error = col("baseline") - col("rating")
    train_errors, test_errors = (
        compute_prediction_errors(
            model.predict(ratings, holdout.train), ratings
        ).filter("source = 'model'")
        for ratings in (holdout.train, holdout.test)
    )
    assert train_errors.agg(rmse(error) / rmse(baseline_error)).first()[0] <= 0.6
    assert test_errors.agg(
        median(F.abs(error)) < median(F.abs(baseline_error))
    ).first()[0]


def test_parameter_search_flags_lowest_test_rmse_as_best(spark, medium_tables):
    rows = factors.factor_parameter_search(spark, medium_tables).collect()
    assert {row[:2] for row in rows} == {
        (k, r) for k in (2, 5, 10) for r in ("0.01", "0.1")
    }
    best = min(rows, key=lambda row: row.test_rmse)
    assert [row for row in rows if row.is_best] == [best]
    assert all(row.train_rmse < row.test_rmse for row in rows)
    baseline_sql = f"""WITH {HOLDOUT} SELECT sqrt(avg(pow(rating - movie_mean, 2)))
        FROM test JOIN movie_means USING (movie_id) SEMI JOIN train USING (user_id)"""
    assert (
        best.n_pairs >= 500
        and best.test_rmse < fetch_sql_rows(medium_tables, baseline_sql)[0][0]
    )


def test_splitting_hot_key_does_not_change_vectors(spark, lower_limits):
    ratings = spark.range(6_000).selectExpr(
        "id div 6 + 5000000000 AS user_id",
        "if(id % 6 = 0, 0, id % 6 * 100 + pmod(xxhash64(id), 20)) AS movie_id",
        "1 + pmod(xxhash64(id, 1), 9) / 2 AS rating",
    )
    unsplit = FactorModel.train(ratings)
    lower_limits(KEY_ROWS=60)
    split = FactorModel.train(ratings)
    assert_rows_equal(split.vectors, unsplit.vectors)
    refit_movies = split.refit("movie", ratings)
    assert_rows_equal(
        split.in_columns(split.side("movie")), split.in_columns(refit_movies), 1e-5
    )


def test_fold_in_vectors_match_ridge_regression(spark, odd_tables, vectors):
    histories_sql = f"""WITH {LATEST_STARS}
        SELECT user_id, list((movie_id, rating)) FROM latest GROUP BY 1"""
    expected = []
    for user, history in fetch_sql_rows(odd_tables, histories_sql):
        known = [
            (vectors["movie"][m], rating)
            for m, rating in history
            if m in vectors["movie"]
        ]
        if known and user not in vectors["user"]:
            design = np.vstack(
                [[v for v, _ in known], np.sqrt(0.01 * len(known)) * np.eye(5)]
            )
            solution = np.linalg.lstsq(design, [r for _, r in known] + [0] * 5)[0]
            expected.append((user, len(known), *solution))
    assert expected
    assert_rows_equal(factors.factor_fold_in(spark, odd_tables), expected)


@pytest.mark.parametrize("block_vectors", [1_000, 4])
def test_recommendations_match_exact_top_k(
    spark, odd_tables, vectors, lower_limits, block_vectors
):
    lower_limits(BLOCK_VECTORS=block_vectors)
    train = load_holdout(spark, odd_tables).train
    rated_pairs = {row[:2] for row in train.collect()}
    candidates = [
        m for m in vectors["movie"] if sum(movie == m for _, movie in rated_pairs) >= 5
    ]
    expected = []
    for user, vector in vectors["user"].items():
        scores = sorted(
            (-vector @ vectors["movie"][m], m)
            for m in candidates
            if (user, m) not in rated_pairs
        )
        expected += [
            (user, rank, m, -score) for rank, (score, m) in enumerate(scores[:4], 1)
        ]
    model = FactorModel.train(train)
    lower_limits(KEY_ROWS=block_vectors)
    assert_rows_equal(recommend_top_movies(model, train, k=4), expected)
