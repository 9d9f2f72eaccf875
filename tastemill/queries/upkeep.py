"""Exports, splits and incremental updates of the rating tables, written to scratch space."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from tastemill.jobs.exports import export_holdout_pairs, export_ratings, export_split
from tastemill.jobs.upkeep import MovieMeanStore, RatingStore
from tastemill.plans.scratch import scratch_path
from tastemill.queries.inputs import load_holdout
from tastemill.queries.sql_parts import (
    HOLDOUT,
    LATEST_STARS,
    RATE_EVENTS,
    RATING_CHANGES,
    VALID_STARS,
)
from tastemill.sources.tables import load_table


def export_sorted_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Export the whole-star ratings to sorted CSV files and read back the data lines."""
    return export_ratings(
        load_table(spark, folder, "star_ratings"), scratch_path(spark, "export")
    )


EXPORT_SORTED_RATINGS_SQL = f"""
WITH {LATEST_STARS}
SELECT row_number() OVER (ORDER BY user_id, movie_id) - 1 AS line_index,
    concat(user_id, ',', movie_id, ',', rating, '.0,', rated_at) AS line
FROM latest"""


def holdout_split(spark: SparkSession, folder: str) -> DataFrame:
    """Split the half-star ratings into training and test sets, flagging cold-start test rows."""
    output_paths = (scratch_path(spark, name) for name in ("train", "test"))
    return export_split(load_holdout(spark, folder), *output_paths)


HOLDOUT_SPLIT_SQL = f"""
WITH {HOLDOUT}
SELECT *, 'train' AS split, NULL AS coverage FROM train
UNION ALL
SELECT user_id, movie_id, rating, 'test',
    CASE WHEN user_mean + movie_mean IS NOT NULL THEN 'warm'
        WHEN movie_mean IS NOT NULL THEN 'cold_user'
        WHEN user_mean IS NOT NULL THEN 'cold_movie' ELSE 'cold_both' END
FROM test LEFT JOIN user_means USING (user_id) LEFT JOIN movie_means USING (movie_id)"""


def sample_holdout_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Generate new holdout pairs by reproducibly sampling 20% of each user's rated movies."""
    ratings = load_table(spark, folder, "half_star_ratings")
    return export_holdout_pairs(ratings, scratch_path(spark, "pairs"))


def merge_feed_into_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the feed's upserts and retractions in batches and return the stored ratings."""
    store = RatingStore(spark, scratch_path(spark, "ratings"))
    store.initialize(load_table(spark, folder, "star_ratings"))
    store.merge_in_batches(load_table(spark, folder, "rating_feed"), n_batches=3)
    return store.ratings()


MERGE_FEED_INTO_RATINGS_SQL = f"""
WITH {VALID_STARS}, {RATING_CHANGES},
winners AS (
    SELECT * FROM (SELECT * FROM changes UNION ALL BY NAME SELECT * FROM valid)
    QUALIFY row_number() OVER (
        PARTITION BY user_id, movie_id
        ORDER BY rated_at DESC NULLS LAST, event_id DESC NULLS LAST, rating DESC) = 1)
SELECT user_id, movie_id, rating, rated_at, if(event_id IS NULL, 'stored', 'feed') AS origin
FROM winners WHERE rating IS NOT NULL"""


def refresh_movie_means(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh the stored movie means with every day of a completed feed and return them."""
    store = MovieMeanStore(spark, scratch_path(spark, "means"))
    store.initialize(load_table(spark, folder, "star_ratings"))
    store.refresh(load_table(spark, folder, "rating_feed"), through=datetime.date.max)
    return store.means()


REFRESH_MOVIE_MEANS_SQL = f"""
WITH {VALID_STARS}, {RATE_EVENTS}
SELECT movie_id, count(*) AS n_ratings, avg(rating) AS avg_rating, max(received_day) AS last_day
FROM (
    SELECT movie_id, rating, received_day FROM rate_events
    UNION ALL SELECT movie_id, rating, NULL FROM valid)
GROUP BY ALL"""
