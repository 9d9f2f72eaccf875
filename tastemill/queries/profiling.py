"""Data quality checks and exact and approximate statistics for the rating tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tastemill.operators import profiling
from tastemill.operators.ratings import (
    HALF_STAR_SCALE,
    WHOLE_STAR_SCALE,
    assign_dense_ids,
    filter_valid_ratings,
)
from tastemill.sources.tables import load_table

_SCALES = {"star_ratings": WHOLE_STAR_SCALE, "half_star_ratings": HALF_STAR_SCALE}


def _union_results(results: dict[str, DataFrame]) -> DataFrame:
    first, second = (
        df.select(lit(name).alias("table_name"), "*") for name, df in results.items()
    )
    return first.unionByName(second)


def rating_integrity_audit(
    spark: SparkSession, folder: str, strict: bool = False
) -> DataFrame:
    """Count invalid values, unknown ids and duplicates in both rating tables.

    With `strict`, any violation other than a duplicate raises `DataQualityError`.
    """
    viewers, movies = (
        load_table(spark, folder, name) for name in ("viewers", "movies")
    )
    audits = {}
    for name, scale in _SCALES.items():
        ratings = load_table(spark, folder, name)
        audits[name] = profiling.audit_integrity(
            ratings, viewers, movies, scale, strict
        )
    return _union_results(audits)


RATING_INTEGRITY_AUDIT_SQL = " UNION ALL ".join(f"""
SELECT '{name}' AS table_name, count(*) AS n_rows, count(*) FILTER (rating IS NULL) AS null_rating,
    count(*) FILTER (isnan(rating) OR rating NOT BETWEEN {scale.lowest} AND 5) AS bad_rating,
    count(*) FILTER (user_id NOT IN (SELECT user_id FROM viewers)) AS unknown_user,
    count(*) FILTER (movie_id NOT IN (SELECT movie_id FROM movies)) AS unknown_movie,
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {name})) AS repeated_rows,
    count(*) - count(DISTINCT (user_id, movie_id)) AS repeated_keys
FROM {name}""" for name, scale in _SCALES.items())


def rating_matrix_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Report each rating matrix's size, density and co-rating count (a pairwise job's workload)."""
    summaries = {
        name: profiling.summarize_rating_matrix(
            filter_valid_ratings(load_table(spark, folder, name), scale)
        )
        for name, scale in _SCALES.items()
    }
    return _union_results(summaries)


RATING_MATRIX_SUMMARY_SQL = " UNION ALL ".join(f"""(
WITH valid AS (SELECT * FROM {name} WHERE rating BETWEEN {scale.lowest} AND 5),
audiences AS (SELECT count(DISTINCT user_id) AS n FROM valid GROUP BY movie_id)
SELECT '{name}' AS table_name, count(*) AS n_ratings, avg(rating) AS avg_rating,
    count(DISTINCT user_id) AS n_users, count(DISTINCT movie_id) AS n_movies,
    count(DISTINCT (user_id, movie_id)) AS n_pairs,
    n_pairs / nullif(n_users * n_movies, 0) AS density,
    (SELECT coalesce(sum(n * (n - 1) // 2), 0)::BIGINT FROM audiences) AS n_co_ratings
FROM valid)""" for name, scale in _SCALES.items())


def dense_id_index(spark: SparkSession, folder: str) -> DataFrame:
    """Map sparse user and movie ids to consecutive indexes for use in matrices and graphs."""
    return assign_dense_ids(load_table(spark, folder, "star_ratings"))


DENSE_ID_INDEX_SQL = """
SELECT *, row_number() OVER (PARTITION BY entity ORDER BY entity_id) - 1 AS dense_index
FROM (
    SELECT 'user' AS entity, user_id AS entity_id FROM star_ratings
    UNION SELECT 'movie', movie_id FROM star_ratings)"""


def approx_distinct_raters(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the distinct raters per genre and gender, typically within 1%."""
    tables = (
        load_table(spark, folder, name)
        for name in ("star_ratings", "viewers", "movies")
    )
    return profiling.estimate_genre_audiences(*tables)


def approx_heavy_movies(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the heavy hitters (movies with at least 0.5% of the ratings) in one pass."""
    return profiling.estimate_heavy_hitters(load_table(spark, folder, "star_ratings"))


def approx_support_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate basket size and movie support quantiles to help choose a mining threshold."""
    return profiling.compute_support_quantiles(
        load_table(spark, folder, "star_ratings")
    )
