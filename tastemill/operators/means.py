"""Mean ratings by movie, user, genre and demographic segment.

These functions do not validate their input rows; apply `filter_valid_ratings` first.
Ratings are pre-aggregated per movie before the catalog join, so popular movies do not skew it.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    avg,
    col,
    concat_ws,
    count,
    count_distinct,
    desc,
    explode,
    greatest,
    lit,
    posexplode,
    try_divide,
    when,
)

from tastemill.functions.text import genre_list
from tastemill.operators.ratings import RATING_KEY
from tastemill.plans.ordering import collect_ordered_lists, top_k
from tastemill.plans.scratch import materialize
from tastemill.plans.skew import HotKeys, join_by_size, repartition_by_size

# Default rating for movies with no ratings.
NEUTRAL_RATING = 2.5

GENDERS = ("F", "M")


def compute_mean_ratings(ratings: DataFrame, *keys: str) -> DataFrame:
    """Compute `n_ratings` and `avg_rating` grouped by `keys`."""
    return ratings.groupBy(*keys).agg(
        count("*").alias("n_ratings"), avg("rating").alias("avg_rating")
    )


def build_mean_lookup(ratings: DataFrame, key: str, output_col: str) -> DataFrame:
    """Build a materialized lookup table with the mean rating per `key` in `output_col`.

    Spark knows a materialized table's size, so it broadcasts a small one and otherwise splits
    skewed keys.
    """
    return materialize(ratings.groupBy(key).agg(avg("rating").alias(output_col)))


def compute_rating_totals(ratings: DataFrame, *keys: str) -> DataFrame:
    """Compute `n_ratings` and `rating_sum` by `keys`, as additive partial aggregates of the mean."""
    return ratings.groupBy(*keys).agg(
        count("*").alias("n_ratings"), F.sum("rating").alias("rating_sum")
    )


def mean_from_totals() -> Column:
    """Return the `avg_rating` expression for the output of `compute_rating_totals`."""
    return try_divide("rating_sum", "n_ratings").alias("avg_rating")


def roll_up_totals(totals: DataFrame, *keys: str) -> DataFrame:
    """Roll up `compute_rating_totals` output to `n_ratings` and `avg_rating` by coarser `keys`."""
    sums = [F.sum(name).alias(name) for name in ("n_ratings", "rating_sum")]
    return (
        totals.groupBy(*keys).agg(*sums).select(*keys, "n_ratings", mean_from_totals())
    )


def with_gender(
    ratings: DataFrame, viewers: DataFrame, genders: Sequence[str] = ()
) -> DataFrame:
    """Inner join ratings with `viewers` to add `gender`, optionally filtering to `genders`."""
    viewer_genders = viewers.select("user_id", "gender")
    filtered_viewers = (
        viewer_genders.filter(col("gender").isin(*genders))
        if genders
        else viewer_genders
    )
    return join_by_size(ratings, filtered_viewers, "user_id")


def explode_genres(movies: DataFrame) -> DataFrame:
    """Return one row per movie and individual `genre`."""
    return movies.select("movie_id", explode(genre_list(col("genres"))).alias("genre"))


def movie_gender_means(ratings: DataFrame, viewers: DataFrame) -> DataFrame:
    """Compute the mean rating per movie and gender."""
    return compute_mean_ratings(with_gender(ratings, viewers), "movie_id", "gender")


def genre_gender_means(
    ratings: DataFrame, viewers: DataFrame, movies: DataFrame
) -> DataFrame:
    """Compute the mean rating per full genre string and gender; `Action|Comedy` is its own group."""
    totals = compute_rating_totals(with_gender(ratings, viewers), "movie_id", "gender")
    return roll_up_totals(totals.join(movies, "movie_id"), "genres", "gender")


def catalog_mean_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return each catalog movie's rating count, rater count and mean (`NEUTRAL_RATING` if unrated)."""
    movie_totals = (
        compute_rating_totals(ratings, *RATING_KEY)
        .groupBy("movie_id")
        .agg(
            F.sum("n_ratings").alias("n_ratings"),
            F.sum("rating_sum").alias("rating_sum"),
            count("*").alias("n_raters"),
        )
    )
    return (
        movies.join(movie_totals, "movie_id", "left")
        .select("movie_id", "title", "n_ratings", "n_raters", mean_from_totals())
        .fillna({"n_ratings": 0, "n_raters": 0, "avg_rating": NEUTRAL_RATING})
    )


def build_user_profiles(ratings: DataFrame) -> DataFrame:
    """Compute each user's rating count, distinct movie count, mean rating and population variance."""
    rating = col("rating")
    variance = greatest(avg(rating * rating) - avg(rating) * avg(rating), lit(0.0))
    return ratings.groupBy("user_id").agg(
        count("*").alias("n_ratings"),
        count_distinct("movie_id").alias("n_movies"),
        avg(rating).alias("avg_rating"),
        variance.alias("rating_variance"),
    )


def build_user_histories(ratings: DataFrame) -> DataFrame:
    """Collect each user's ratings into a `history` of `movie_id:rating` entries, oldest first."""
    entry = concat_ws(":", "movie_id", "rating")
    sort_columns = ["rated_at", "movie_id", "rating"]
    histories = collect_ordered_lists(
        ratings, ["user_id"], sort_columns, ",", history=entry
    )
    return histories.withColumnRenamed("n_entries", "n_ratings")


def center_ratings(
    ratings: DataFrame, keys: Sequence[str] = tuple(RATING_KEY)
) -> DataFrame:
    """Add each rating's deviation from its user and movie means (`user_deviation`, `movie_deviation`)."""
    result = ratings
    for key in keys:
        means = materialize(compute_mean_ratings(ratings, key))
        hot_keys = HotKeys.find(means, key, size=F.max("n_ratings"))
        result = (
            hot_keys.join(result, means.drop("n_ratings"))
            .withColumn(
                key.replace("_id", "_deviation"), col("rating") - col("avg_rating")
            )
            .drop("avg_rating")
        )
    return result


def compute_gender_gap(ratings: DataFrame, viewers: DataFrame) -> DataFrame:
    """Compute each movie's female and male rating counts and means, and the gap between the means."""
    female_rating, male_rating = (
        when(col("gender") == gender, col("rating")) for gender in GENDERS
    )
    return (
        with_gender(ratings, viewers, GENDERS)
        .groupBy("movie_id")
        .agg(
            count(female_rating).alias("n_female"),
            count(male_rating).alias("n_male"),
            avg(female_rating).alias("avg_female"),
            avg(male_rating).alias("avg_male"),
            (avg(female_rating) - avg(male_rating)).alias("gap"),
        )
    )


def top_rated_order() -> list[Column]:
    """Return the top-rated sort order: descending mean and rating count, then ascending movie ID."""
    return [desc("avg_rating"), desc("n_ratings"), asc("movie_id")]


def top_movies_per_genre(
    ratings: DataFrame,
    viewers: DataFrame,
    movies: DataFrame,
    k: int = 10,
    min_ratings: int = 10,
) -> DataFrame:
    """Return the top `k` movies per individual genre and gender, among those meeting `min_ratings`."""
    means = compute_mean_ratings(
        with_gender(ratings, viewers, GENDERS), "movie_id", "gender"
    )
    eligible_means = means.filter(col("n_ratings") >= min_ratings)
    means_with_genre = eligible_means.join(explode_genres(movies), "movie_id")
    return top_k(
        means_with_genre, ["genre", "gender"], top_rated_order(), k, "movie_rank"
    ).select("genre", "gender", "movie_rank", "movie_id", "n_ratings", "avg_rating")


def genre_demographic_means(
    ratings: DataFrame,
    viewers: DataFrame,
    movies: DataFrame,
    attributes: Sequence[str] = ("gender", "age", "occupation"),
) -> DataFrame:
    """Compute the mean rating per individual genre, viewer `attribute` and its value (`segment`).

    Ratings are repartitioned by movie before aggregation, so each task holds totals only for its
    own movies.
    """
    hot_keys = HotKeys.find(ratings, "movie_id")
    salted_ratings = hot_keys.salted(
        ratings.join(viewers, "user_id").select(*RATING_KEY, "rating", *attributes)
    )
    attribute_values = posexplode(
        array(*[col(name).cast("string") for name in attributes])
    )
    segment_ratings = (
        repartition_by_size(salted_ratings, *hot_keys.join_keys)
        .select(
            *hot_keys.join_keys, "rating", attribute_values.alias("place", "segment")
        )
        .filter(col("segment").isNotNull())
    )
    totals_with_genre = (
        compute_rating_totals(segment_ratings, *hot_keys.join_keys, "place", "segment")
        .join(hot_keys.copies(explode_genres(movies)), hot_keys.join_keys)
        .withColumn("attribute", lit(list(attributes))[col("place")])
    )
    return roll_up_totals(totals_with_genre, "genre", "attribute", "segment")
