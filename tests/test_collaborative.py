"""Check neighborhood predictions and baselines against hand-computed and pure Python results."""

import random
import statistics
from collections import defaultdict

import pytest
from pyspark.sql.functions import col, explode, lit, when

from tastemill.operators.prediction import collaborative
from tastemill.operators.prediction.evaluation import Accuracy
from tastemill.operators.prediction.neighborhoods import (
    find_highest_id_raters,
    find_most_similar_raters,
)
from tastemill.plans.scratch import materialize
from tastemill.queries import neighbors
from tastemill.queries.sql_parts import HOLDOUT
from tests.compare import assert_matches_sql, assert_rows_equal, fetch_sql_rows
from tests.odd_tables import write_tables

RATINGS_SCHEMA = "user_id long, movie_id long, rating double"
PAIRS_SCHEMA = "user_id long, movie_id long"


def correlation(rating_pairs) -> float:
    xs, ys = zip(*rating_pairs)
    return (
        round(statistics.correlation(xs, ys), 9)
        if len(set(xs)) > 1 < len(set(ys))
        else 0.0
    )


@pytest.mark.parametrize(
    ("crowd_size", "decay", "more_limits"),
    [
        (1, 0.5, {}),
        (12, 0.5, {}),
        (30, 0.5, {}),
        (1, 1.5, {}),
        (12, 0.05, {}),
        (12, 0.5, {"KEY_ROWS": 17}),
    ],
)
def test_neighbors_are_independent_of_popularity_threshold(
    spark, lower_limits, crowd_size, decay, more_limits
):
    lower_limits(CROWD_SIZE=crowd_size, TILE_ROWS=20, **more_limits)
    rng = random.Random(crowd_size)
    ratings = {
        user: {
            m: float(rng.randint(1, 5))
            for m in range(20)
            if rng.random() < 0.7 / (1 + m * decay)
        }
        for user in range(80)
    }
    targets = [
        (user, m) for user in ratings for m in (0, 1, 4, 15) if m not in ratings[user]
    ]
    by_weight, by_id = [], []
    for user, movie in targets:
        shared = {
            other: [
                (ratings[user][m], history[m])
                for m in ratings[user].keys() & history.keys()
            ]
            for other, history in ratings.items()
            if movie in history and ratings[user].keys() & history.keys()
        }
        for other in sorted(
            shared, key=lambda other: (-correlation(shared[other]), other)
        )[:3]:
            by_weight.append(
                (user, movie, other, correlation(shared[other]), len(shared[other]))
            )
        for other in sorted(other for other in shared if other > user)[-3:]:
            by_id.append((user, movie, other, correlation(set(shared[other]))))

    rows = [
        (user, m, rating)
        for user, history in ratings.items()
        for m, rating in history.items()
    ]
    train = materialize(spark.createDataFrame(rows, RATINGS_SCHEMA))
    pairs = materialize(spark.createDataFrame(targets, PAIRS_SCHEMA))
    columns = ["user_id", "movie_id", "neighbor_id", "weight"]
    assert_rows_equal(
        find_most_similar_raters(train, pairs, 3).select(*columns, "n_common"),
        by_weight,
    )
    assert_rows_equal(find_highest_id_raters(train, pairs, 3).select(*columns), by_id)


def test_hot_keys_as_target_and_only_shared_movie_avoid_quadratic_work(spark):
    """All 50,000 raters of movie 1 are candidates for each of the other 50,000 users."""
    users = spark.range(100_000).toDF("user_id")
    movies = when(col("user_id") >= 50_000, lit([0, 1])).otherwise(lit([0]))
    train = users.select(
        "*", explode(movies).alias("movie_id"), lit(3.0).alias("rating")
    )
    targets = users.filter("user_id < 50000").withColumn("movie_id", lit(1))
    result = find_most_similar_raters(materialize(train), targets, 2)
    assert_rows_equal(
        result.groupBy("neighbor_id").count(), [(50_000, 50_000), (50_001, 50_000)]
    )


def test_recommendations_match_sql_with_oversized_neighbor_history(
    spark, tmp_path, lower_limits
):
    lower_limits(CROWD_SIZE=30, KEY_ROWS=100)
    rng = random.Random(0)
    histories = {0: range(400), 1: range(0, 90, 2)}
    histories |= {
        user: rng.sample(range(30), rng.randint(3, 7)) for user in range(2, 40)
    }
    rows = [
        (u, m, rng.randint(1, 10) / 2, 0)
        for u, movies in histories.items()
        for m in movies
    ]
    folder = write_tables(tmp_path, {"half_star_ratings": rows})
    result = neighbors.neighbor_recommendations(spark, folder)
    assert (
        assert_matches_sql(result, folder, neighbors.NEIGHBOR_RECOMMENDATIONS_SQL) > 100
    )


def test_out_of_range_and_missing_predictions_use_augmented_means(spark):
    train = spark.createDataFrame([(1, 1, 2.0), (1, 2, 4.0)], RATINGS_SCHEMA)
    raw = [(1, 3, 4.5), (1, 4, 5.0), (1, 5, 6.0), (1, 6, 0.0), (1, 7, -0.1)]
    pairs = spark.createDataFrame(
        [*[row[:2] for row in raw], (1, 8), (2, 3), (2, 4)], PAIRS_SCHEMA
    )
    raw = spark.createDataFrame(raw, f"{PAIRS_SCHEMA}, raw double")
    assert_rows_equal(
        collaborative.apply_prediction_fallbacks(train, pairs, raw),
        [
            (1, 3, 4.5, "neighbors"),
            (1, 4, 5.0, "neighbors"),
            (1, 5, 3.5, "repaired"),
            (1, 6, 0.0, "neighbors"),
            (1, 7, 3.5, "repaired"),
            (1, 8, 3.5, "user_mean"),
            (2, 3, 4.5, "movie_mean"),
            (2, 4, 2.3, "default"),
        ],
    )


def test_accuracy_report_skips_empty_error_bins(spark):
    errors = spark.createDataFrame(
        [(0.0,), (-0.5,), (1.0,), (2.5,), (-4.0,)], "error double"
    )
    assert Accuracy.of(errors).lines() == [
        ">=0 and <1:2",
        ">=1 and <2:1",
        ">=2 and <3:1",
        ">=4:1",
        f"RMSE = {4.7**0.5}",
    ]


@pytest.mark.parametrize("key_rows", [1_000, 12])
def test_biases_match_ten_alternating_iterations(
    spark, odd_tables, lower_limits, key_rows
):
    lower_limits(KEY_ROWS=key_rows)
    train = fetch_sql_rows(odd_tables, f"WITH {HOLDOUT} SELECT * FROM train")
    global_mean = statistics.fmean(rating for *_, rating in train)
    biases = [defaultdict(float), defaultdict(float)]
    for side in [1, 0] * 10:
        residuals = defaultdict(list)
        for row in train:
            residuals[row[side]].append(
                row[2] - global_mean - biases[1 - side][row[1 - side]]
            )
        biases[side].update(
            {key: statistics.fmean(values) for key, values in residuals.items()}
        )
    pairs = fetch_sql_rows(odd_tables, "SELECT DISTINCT * FROM holdout_pairs")
    assert_rows_equal(
        neighbors.bias_baseline_predictions(spark, odd_tables),
        [
            (user, movie, global_mean + biases[0][user] + biases[1][movie])
            for user, movie in pairs
        ],
    )
