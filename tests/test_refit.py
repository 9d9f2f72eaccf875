"""Tests for refitting one side of a factor model while the other is held fixed."""

from tastemill.operators.prediction.factors import FactorModel, FactorSettings
from tastemill.plans.scratch import materialize
from tests.compare import assert_rows_equal
from tests.test_buckets import sum_plan_metric


def test_refit_shuffles_ratings_instead_of_partial_aggregates(
    spark, settings, lower_limits
):
    users = spark.range(5_000).selectExpr(
        "'user' AS entity",
        "id AS entity_id",
        "4L AS n_ratings",
        "transform(sequence(1, 5), i -> pmod(xxhash64(id, i), 65536) / 65536) AS vector",
    )
    ratings = spark.range(20_000, numPartitions=8).selectExpr(
        "id div 4 AS user_id",
        "if(id % 20 = 0, -1, id % 4001) AS movie_id",
        "1 + id % 5 AS rating",
    )
    model = FactorModel(materialize(users), FactorSettings())
    ratings = materialize(ratings)
    expected = model.refit("movie", ratings).collect()
    lower_limits(KEY_ROWS=500, TASK_BYTES=50_000)
    settings({"spark.sql.adaptive.enabled": False})
    movie_factors = model.refit("movie", ratings)
    assert_rows_equal(movie_factors.collect(), expected)
    assert (
        sum_plan_metric(movie_factors, "Exchange", "shuffleBytesWritten") < 70 * 20_000
    )
