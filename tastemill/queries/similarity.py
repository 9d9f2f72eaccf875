"""Pairwise similarity queries for users and movies."""

from pyspark.sql import DataFrame, SparkSession

from tastemill.operators import similarity
from tastemill.operators.overlap import to_set_rows
from tastemill.operators.ratings import (
    WHOLE_STAR_SCALE,
    get_latest_ratings,
    get_rated_pairs,
)
from tastemill.plans.scratch import materialize
from tastemill.queries.inputs import load_holdout
from tastemill.queries.sql_parts import HOLDOUT, LATEST_STARS, PEARSON
from tastemill.sources.tables import load_table

_AS_USERS = {"a": "user_a", "b": "user_b"}


def _load_movie_sets(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return to_set_rows(
        get_rated_pairs(load_table(spark, folder, table)), "user_id", "movie_id"
    )


def user_similarity(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the Pearson correlation of each user pair sharing at least two training movies."""
    weights = similarity.compute_correlations(
        load_holdout(spark, folder).train, "user_id", "movie_id"
    )
    return weights.withColumnsRenamed(_AS_USERS)


USER_SIMILARITY_SQL = f"""
WITH {HOLDOUT}
SELECT user_a, user_b, count(*) AS n_common, avg(x) AS mean_a, avg(y) AS mean_b, {PEARSON} AS weight
FROM train a (user_a, movie_id, x) JOIN train b (user_b, movie_id, y) USING (movie_id)
WHERE user_a < user_b GROUP BY ALL HAVING n_common >= 2"""


def similar_movies(spark: SparkSession, folder: str) -> DataFrame:
    """Return each movie's five most correlated movies, requiring at least ten common raters."""
    latest = get_latest_ratings(
        load_table(spark, folder, "star_ratings"), WHOLE_STAR_SCALE
    )
    latest = materialize(latest.drop("rated_at"))
    weights = similarity.compute_correlations(
        latest, "movie_id", "user_id", min_shared=10
    )
    return (
        similarity.select_most_similar(weights, 5)
        .select("a", "rank", "b", "n_common", "weight")
        .toDF("movie_id", "similar_rank", "similar_movie_id", "n_common", "weight")
    )


SIMILAR_MOVIES_SQL = f"""
WITH {LATEST_STARS},
weights AS (
    SELECT movie_id, similar_movie_id, count(*) AS n_common, {PEARSON} AS weight
    FROM latest a (user_id, movie_id, x)
    JOIN latest b (user_id, similar_movie_id, y) USING (user_id)
    WHERE movie_id <> similar_movie_id GROUP BY ALL HAVING n_common >= 10 AND weight > 0)
SELECT movie_id,
    row_number() OVER (PARTITION BY movie_id ORDER BY weight DESC, similar_movie_id)::INT
        AS similar_rank,
    similar_movie_id, n_common, weight
FROM weights QUALIFY similar_rank <= 5"""


def viewer_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find user pairs with at least 20 rated movies in common, and list those movies."""
    overlaps = similarity.find_large_overlaps(
        _load_movie_sets(spark, folder, "star_ratings"), 20
    )
    return overlaps.withColumnsRenamed({**_AS_USERS, "shared": "shared_movie_ids"})


VIEWER_OVERLAPS_SQL = """
WITH rated AS (
    SELECT *, count(*) OVER (PARTITION BY user_id) AS n
    FROM (SELECT DISTINCT user_id, movie_id FROM star_ratings) QUALIFY n >= 20)
SELECT user_a, user_b, count(*) AS n_common, n_a + n_b - count(*) AS n_union,
    string_agg(movie_id, ',' ORDER BY movie_id) AS shared_movie_ids,
    count(*) = least(n_a, n_b) AS contained
FROM rated a (user_a, movie_id, n_a) JOIN rated b (user_b, movie_id, n_b) USING (movie_id)
WHERE user_a < user_b GROUP BY user_a, user_b, n_a, n_b HAVING n_common >= 20"""


def approx_similar_users(spark: SparkSession, folder: str) -> DataFrame:
    """Find user pairs whose movie sets have Jaccard similarity >= 0.6. May miss a few pairs."""
    similar_pairs = similarity.find_near_duplicate_sets(
        _load_movie_sets(spark, folder, "half_star_ratings")
    )
    return similar_pairs.withColumnsRenamed(_AS_USERS)
