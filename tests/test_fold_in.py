"""Test factor model fold-in with many new users."""

from pyspark.sql.functions import input_file_name

from tastemill.operators.prediction.factors import FactorModel, FactorSettings
from tastemill.operators.ratings import WHOLE_STAR_SCALE, get_latest_ratings
from tastemill.plans.scratch import materialize


def test_ratings_and_new_users_are_partitioned_without_skew(spark, settings):
    settings({"spark.tastemill.taskBytes": 5_000})
    ratings = spark.range(20_000).selectExpr(
        "xxhash64(id div 2) AS user_id",
        "id % 7 AS movie_id",
        "3 AS rating",
        "id AS rated_at",
    )
    movies = spark.range(7).selectExpr(
        "'movie' AS entity",
        "id AS entity_id",
        "1L AS n_ratings",
        "array(1D, id) AS vector",
    )
    latest_ratings = materialize(
        get_latest_ratings(materialize(ratings), WHOLE_STAR_SCALE)
    )
    users = materialize(
        FactorModel(movies, FactorSettings(rank=2)).fold_in(latest_ratings)
    )
    for df, n_rows in ((latest_ratings, 20_000), (users, 10_000)):
        sizes = [
            row["count"] for row in df.groupBy(input_file_name()).count().collect()
        ]
        assert sum(sizes) == n_rows and max(sizes) < n_rows / 10
