"""Queries that run a streaming job until it has processed all available files of one table."""

from pyspark.sql import DataFrame, SparkSession

from tastemill.plans.scratch import scratch_path
from tastemill.queries.graph import CO_RATING_EDGES_SQL
from tastemill.queries.sql_parts import (
    ERROR_BAND,
    RATE_EVENTS,
    RATING_CHANGES,
    USABLE_SPECIMENS,
    VALID_STARS,
)
from tastemill.sources.tables import load_table, stream_table, table_path
from tastemill.streaming.centroids import SpeciesCentroids
from tastemill.streaming.factors import FactorRefresh
from tastemill.streaming.means import (
    DailyMovieRatings,
    MovieGenderMeans,
    PredictionMonitor,
    CurrentMovieMeans,
)
from tastemill.streaming.pairs import CoRatingEdges, FrequentPairs


def _read_stream(
    spark: SparkSession, folder: str, name: str = "rating_feed"
) -> DataFrame:
    return stream_table(spark, table_path(folder, name), name)


def _store(spark: SparkSession) -> str:
    return scratch_path(spark, "stream")


def stream_movie_gender_means(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the mean rating per movie and gender from the feed."""
    job = MovieGenderMeans(spark, _store(spark), load_table(spark, folder, "viewers"))
    return job.catch_up(_read_stream(spark, folder))


STREAM_MOVIE_GENDER_MEANS_SQL = f"""
WITH {RATE_EVENTS}
SELECT movie_id, gender, count(*) AS n_ratings, avg(rating) AS avg_rating
FROM rate_events JOIN viewers USING (user_id) WHERE gender IS NOT NULL GROUP BY ALL"""


def stream_current_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Count each movie's active and retracted ratings, and average the active ones."""
    return CurrentMovieMeans(spark, _store(spark)).catch_up(_read_stream(spark, folder))


STREAM_CURRENT_RATINGS_SQL = f"""
WITH {RATING_CHANGES},
winners AS (
    SELECT * FROM changes
    QUALIFY row_number() OVER (
        PARTITION BY user_id, movie_id ORDER BY rated_at DESC NULLS LAST, event_id DESC) = 1)
SELECT movie_id, count(rating) AS n_standing, count(*) - count(rating) AS n_retracted,
    avg(rating) AS avg_rating
FROM winners GROUP BY ALL"""


def stream_daily_movie_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate feed ratings by movie and event date, including and counting late arrivals."""
    return DailyMovieRatings(spark, _store(spark)).catch_up(_read_stream(spark, folder))


STREAM_DAILY_MOVIE_RATINGS_SQL = f"""
WITH {RATE_EVENTS}
SELECT DATE '1970-01-01' + (rated_at // 86400)::INT AS rated_day, movie_id, count(*) AS n_ratings,
    avg(rating) AS avg_rating,
    count(*) FILTER (floor(epoch(received_at)) - rated_at > 86400) AS n_late
FROM rate_events WHERE rated_at BETWEEN 0 AND 4102444799 GROUP BY ALL"""


def stream_prediction_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Report daily error bands and RMSE for feed ratings predicted from stored movie means."""
    job = PredictionMonitor(
        spark, _store(spark), load_table(spark, folder, "star_ratings")
    )
    return job.catch_up(_read_stream(spark, folder))


STREAM_PREDICTION_ERRORS_SQL = f"""
WITH {RATE_EVENTS}, {VALID_STARS},
means AS (SELECT movie_id, avg(rating) AS mean FROM valid GROUP BY ALL),
errors AS (
    SELECT received_day, coalesce(mean, 2.5) - rating AS error
    FROM rate_events LEFT JOIN means USING (movie_id)),
days AS (SELECT received_day, sqrt(avg(error * error)) AS rmse FROM errors GROUP BY ALL)
SELECT received_day, {ERROR_BAND} AS band, count(*) AS n_events, rmse
FROM errors JOIN days USING (received_day) GROUP BY ALL"""


def stream_frequent_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Find movie pairs co-rated by at least five users in the feed."""
    return FrequentPairs(spark, _store(spark)).catch_up(_read_stream(spark, folder))


STREAM_FREQUENT_PAIRS_SQL = """
WITH rated AS (SELECT DISTINCT user_id, movie_id FROM rating_feed WHERE kind = 'rate')
SELECT movie_a, movie_b, count(*) AS support
FROM rated a (user_id, movie_a) JOIN rated b (user_id, movie_b) USING (user_id)
WHERE movie_a < movie_b GROUP BY ALL HAVING support >= 5"""


def stream_co_rating_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Build the co-rating graph's edges incrementally from a stream of half-star ratings."""
    return CoRatingEdges(spark, _store(spark)).catch_up(
        _read_stream(spark, folder, "half_star_ratings")
    )


STREAM_CO_RATING_EDGES_SQL = f"SELECT src, dst FROM ({CO_RATING_EDGES_SQL})"


def stream_species_centroids(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the centroid and within-group sum of squares per plot and species from a stream."""
    return SpeciesCentroids(spark, _store(spark)).catch_up(
        _read_stream(spark, folder, "specimens")
    )


STREAM_SPECIES_CENTROIDS_SQL = f"""
WITH {USABLE_SPECIMENS}
SELECT plot_id, species, count(*) AS n_specimens, avg(point[1]) AS sepal_length,
    avg(point[2]) AS sepal_width, avg(point[3]) AS petal_length, avg(point[4]) AS petal_width,
    round(count(*) * (
        var_pop(point[1]) + var_pop(point[2]) + var_pop(point[3]) + var_pop(point[4])
    ), 9) AS within_ss
FROM usable WHERE plot_id IS NOT NULL AND species IS NOT NULL GROUP BY ALL"""


def stream_factor_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Return the factor vectors of a model trained on `star_ratings` and updated from the feed."""
    job = FactorRefresh(spark, _store(spark), load_table(spark, folder, "star_ratings"))
    vectors = job.catch_up(_read_stream(spark, folder))
    return job.model().in_columns(vectors)
