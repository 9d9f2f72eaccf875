"""Test how the factor model partitions ratings into blocks and how many vectors it shuffles."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tastemill.functions.stats import rmse
from tastemill.operators.prediction.factors import (
    FactorModel,
    FactorSettings,
    RatingMatrix,
)
from tastemill.operators.prediction.placement import assign_rating_blocks
from tastemill.plans.scratch import materialize
from tests.compare import assert_rows_equal

N_USERS = 1_200


def circles(spark, n_communities: int) -> DataFrame:
    """Generate ratings where each user rates movie 0 and 12 of their community's 16 movies.

    IDs are hashed so they do not reveal community membership.
    """
    user_expr = "id div 13"
    rating_index_expr = "id % 13"
    movie_expr = f"xxhash64(({user_expr}) % {n_communities}, pmod(hash({user_expr}) + {rating_index_expr}, 16))"
    return materialize(
        spark.range(13 * N_USERS).selectExpr(
            f"xxhash64({user_expr}) AS user_id",
            f"if({rating_index_expr} = 0, 0, {movie_expr}) AS movie_id",
            "1 + pmod(xxhash64(id, 1), 9) / 2 AS rating",
        )
    )


def test_vector_replication_factor_is_close_to_one(spark):
    blocked_ratings, split_sides = assign_rating_blocks(
        circles(spark, 100), 13 * N_USERS, 8
    )
    rows = blocked_ratings.collect()
    assert len(rows) == 13 * N_USERS and split_sides == {"movie"}
    assert len({(row.user_id, row.movie_block) for row in rows}) < 1.2 * N_USERS
    assert len({(row.movie_id, row.user_block) for row in rows}) < 1.2 * 1_600


def test_single_community_is_distributed_across_all_blocks(spark):
    blocked_ratings, _ = assign_rating_blocks(circles(spark, 1), 13 * N_USERS, 32)
    sizes = [
        row["count"] for row in blocked_ratings.groupBy("user_block").count().collect()
    ]
    assert len(sizes) == 32 and max(sizes) < 2 * sum(sizes) / 32


def test_blocked_factorization_preserves_vectors_and_returns_training_rmse(
    spark, lower_limits
):
    ratings = circles(spark, 100)
    settings = FactorSettings(rank=3, iterations=2)
    heavy_user_ratings = ratings.selectExpr("7L", "movie_id", "3D").distinct()
    ratings = materialize(ratings.union(heavy_user_ratings))
    baseline = FactorModel.train(ratings, settings)
    expected_rmse = (
        baseline.score(ratings).agg(rmse(col("score") - col("rating"))).first()[0]
    )
    lower_limits(KEY_ROWS=1_000, TASK_BYTES=20_000)
    with RatingMatrix(ratings) as matrix:
        blocked_model, training_rmse = matrix.factorize_measured(settings)
    assert_rows_equal(blocked_model.vectors, baseline.vectors)
    assert training_rmse == pytest.approx(expected_rmse, rel=1e-9)
