"""Neighborhood collaborative filtering (Resnick et al., 1994): predictions and recommendations.

`train` must be materialized, with one rating per user and movie; `pairs` must be distinct and absent
from `train`. Pass an `audience` built from both to reuse their preprocessing across searches.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    every,
    explode,
    lit,
    row_number,
    sequence,
    sort_array,
    struct,
    when,
)

from tastemill.functions.stats import round_for_comparison, rmse, safe_divide
from tastemill.operators.means import (
    NEUTRAL_RATING,
    build_mean_lookup,
    compute_mean_ratings,
)
from tastemill.operators.prediction.baselines import COLD_START_RATING, with_means
from tastemill.operators.prediction.neighborhoods import (
    Audience,
    find_highest_id_raters,
    find_most_similar_raters,
)
from tastemill.operators.prediction.peers import find_most_similar_users
from tastemill.operators.ratings import RATING_KEY
from tastemill.plans.limits import CROWD_SIZE, KEY_ROWS
from tastemill.plans.ordering import top_k, with_group_position
from tastemill.plans.scratch import materialize, materialize_with_metrics
from tastemill.plans.skew import join_lookups, repartition_by_keys, repartition_by_size
from tastemill.plans.summaries import aggregate_summary_rows

NEIGHBORHOOD_SIZE = 5

# A raw prediction outside this range is replaced by a mean rather than clamped.
LOWEST_PREDICTION, HIGHEST_PREDICTION = 0.0, 5.0


def top_neighbors(
    train: DataFrame,
    pairs: DataFrame,
    k: int = NEIGHBORHOOD_SIZE,
    audience: Audience | None = None,
) -> DataFrame:
    """Return each pair's top `k` neighbors with their `weight`, their mean-centered rating as
    `deviation`, and the target user's `user_mean`. Zero and negative weights are included.
    """
    return _with_rating_deviations(
        find_most_similar_raters(train, pairs, k, audience=audience), train
    )


def raw_predictions(
    train: DataFrame,
    pairs: DataFrame,
    k: int = NEIGHBORHOOD_SIZE,
    audience: Audience | None = None,
) -> DataFrame:
    """Compute `raw`, the user's mean plus the neighbors' weighted deviation, for pairs with neighbors."""
    raw = round_for_comparison(F.max("user_mean") + _weighted_deviation()).alias("raw")
    return top_neighbors(train, pairs, k, audience).groupBy(*RATING_KEY).agg(raw)


def legacy_raw_predictions(
    train: DataFrame,
    pairs: DataFrame,
    k: int = NEIGHBORHOOD_SIZE,
    audience: Audience | None = None,
) -> DataFrame:
    """Compute `raw_predictions` with the legacy algorithm, for comparison with its existing results.

    Neighbors are selected by id instead of weight, identical (weight, deviation) votes are
    deduplicated, and the votes are left-folded so that the running total is reweighted at every step.
    """

    def merge_vote(acc: Column, vote: Column) -> Column:
        return struct(
            (F.abs(acc.w) + F.abs(vote.w)).alias("w"),
            (acc.d * acc.w + vote.d * vote.w).alias("d"),
        )

    vote = struct(
        col("weight").alias("w"), round_for_comparison(col("deviation")).alias("d")
    )
    votes = col("votes")
    raw = round_for_comparison(
        col("user_mean") + safe_divide(col("folded.d"), col("folded.w"))
    )
    return (
        _with_rating_deviations(
            find_highest_id_raters(train, pairs, k, audience), train
        )
        .groupBy(*RATING_KEY, "user_mean")
        .agg(sort_array(collect_set(vote)).alias("votes"))
        .withColumn("folded", aggregate(F.slice(votes, 2, k), votes[0], merge_vote))
        .select(*RATING_KEY, raw.alias("raw"))
    )


def augment_ratings(train: DataFrame, raw_df: DataFrame) -> DataFrame:
    """Union the training ratings with the raw predictions that are strictly inside the valid range."""
    strictly_in_range = (col("raw") > LOWEST_PREDICTION) & (
        col("raw") < HIGHEST_PREDICTION
    )
    return train.select(*RATING_KEY, "rating").union(
        raw_df.filter(strictly_in_range).select(*RATING_KEY, "raw")
    )


def apply_prediction_fallbacks(
    train: DataFrame, pairs: DataFrame, raw_df: DataFrame
) -> DataFrame:
    """Return a `prediction` and its `source` for every pair.

    An in-range raw value is kept ('neighbors'); an out-of-range one is replaced by the user's mean
    ('repaired'). A missing value falls back to the user's mean, then the movie's mean, then a
    default. The means are computed over the output of `augment_ratings`.
    """
    raw_df = materialize(raw_df)
    in_range = col("raw").between(LOWEST_PREDICTION, HIGHEST_PREDICTION)
    prediction = coalesce(
        when(in_range, col("raw")), "user_mean", "movie_mean", lit(COLD_START_RATING)
    )
    source = (
        when(in_range, "neighbors")
        .when(col("raw").isNotNull(), "repaired")
        .when(col("user_mean").isNotNull(), "user_mean")
        .when(col("movie_mean").isNotNull(), "movie_mean")
        .otherwise("default")
    )
    return (
        with_means(pairs, augment_ratings(train, raw_df))
        .join(raw_df, RATING_KEY, "left")
        .select(*RATING_KEY, prediction.alias("prediction"), source.alias("source"))
    )


def predict_user_based(
    train: DataFrame,
    pairs: DataFrame,
    k: int = NEIGHBORHOOD_SIZE,
    legacy: bool = False,
    audience: Audience | None = None,
) -> DataFrame:
    """Predict every pair from the `k` most similar users who rated the movie, with fallbacks."""
    predict = legacy_raw_predictions if legacy else raw_predictions
    return apply_prediction_fallbacks(train, pairs, predict(train, pairs, k, audience))


def movie_based_predictions(
    train: DataFrame, pairs: DataFrame, k: int = NEIGHBORHOOD_SIZE
) -> DataFrame:
    """Predict every pair from the user's own ratings of the `k` most positively correlated movies.

    If there is no such movie, fall back to the target movie's mean, then to `NEUTRAL_RATING`.
    """
    transposed = _swap_users_and_movies(train)
    neighbors = find_most_similar_raters(
        transposed, _swap_users_and_movies(pairs), k, positive_only=True
    )
    means = build_mean_lookup(train, "movie_id", "movie_mean")
    weighted_deviations = (
        neighbors.join(means.toDF("neighbor_id", "neighbor_mean"), "neighbor_id")
        .withColumn("deviation", col("neighbor_rating") - col("neighbor_mean"))
        .groupBy(*RATING_KEY)
        .agg(
            count("*").cast("int").alias("n_neighbors"),
            _weighted_deviation().alias("shift"),
        )
    )
    prediction = round_for_comparison(col("movie_mean") + col("shift"))
    return (
        join_lookups(pairs, movie_id=means)
        .join(_swap_users_and_movies(weighted_deviations), RATING_KEY, "left")
        .select(
            *RATING_KEY,
            coalesce("n_neighbors", lit(0)).alias("n_neighbors"),
            coalesce(prediction, "movie_mean", lit(NEUTRAL_RATING)).alias("prediction"),
        )
    )


def sweep_neighborhood_sizes(
    train: DataFrame, test: DataFrame, sizes: Sequence[int]
) -> DataFrame:
    """Compute raw prediction error metrics for each neighborhood size `k` from a single search."""
    weighted_deviations = [
        _weighted_deviation(col("neighbor_rank") <= k).alias(f"shift_{k}")
        for k in sizes
    ]
    predictions = (
        top_neighbors(train, test, max(sizes))
        .groupBy(*RATING_KEY)
        .agg(F.max("user_mean").alias("user_mean"), *weighted_deviations)
    )

    def build_metrics(k: int) -> dict[str, Column]:
        error = col("user_mean") + col(f"shift_{k}") - col("rating")
        mae = avg(F.abs(error))
        return {"k": lit(k), "n_pairs": count("*"), "rmse": rmse(error), "mae": mae}

    return aggregate_summary_rows(
        predictions.join(test, RATING_KEY), [build_metrics(k) for k in sizes]
    )


def recommend_movies(
    ratings: DataFrame,
    n_movies: int = 10,
    k: int = NEIGHBORHOOD_SIZE,
    min_shared: int = 3,
) -> DataFrame:
    """Return each user's top `n_movies` unrated movies, scored by their `k` most similar users."""
    similar_users = find_most_similar_users(ratings, k, min_shared)
    user_stats, metrics = materialize_with_metrics(
        compute_mean_ratings(ratings, "user_id"), longest=F.max("n_ratings")
    )
    neighbors = (
        similar_users.select(
            col("a").alias("user_id"), col("b").alias("neighbor_id"), "weight"
        )
        .join(user_stats.toDF("user_id", "n_own", "user_mean"), "user_id")
        .join(
            user_stats.toDF("neighbor_id", "n_theirs", "neighbor_mean"), "neighbor_id"
        )
    )
    neighbor_ratings = ratings.withColumnRenamed("user_id", "neighbor_id")
    max_user_ratings = metrics["longest"] or 0
    if max_user_ratings > CROWD_SIZE.of(ratings):
        weighted_ratings = _prune_neighbor_ratings(
            neighbors, neighbor_ratings, n_movies
        )
    else:
        weighted_ratings = repartition_by_keys(neighbors, "user_id").join(
            neighbor_ratings, "neighbor_id"
        )
    # Union in the user's own ratings as null-weight rows, which mark movies to exclude.
    candidates = weighted_ratings.select(
        *RATING_KEY, "rating", "weight", "user_mean", "neighbor_mean"
    )
    candidates = candidates.unionByName(ratings.select(*RATING_KEY).dropna(), True)
    partition_keys = (
        ["user_id"]
        if max_user_ratings * (k + 1) <= KEY_ROWS.of(ratings)
        else RATING_KEY
    )
    score = round_for_comparison(F.max("user_mean") + _weighted_deviation()).alias(
        "score"
    )
    scored = (
        repartition_by_size(candidates, *partition_keys)
        .withColumn("deviation", col("rating") - col("neighbor_mean"))
        .groupBy(*RATING_KEY)
        .agg(score, every(col("weight").isNotNull()).alias("is_unrated"))
        .filter("is_unrated")
    )
    top_movies = top_k(
        scored, ["user_id"], [desc("score"), "movie_id"], n_movies, "movie_rank"
    )
    return top_movies.select("user_id", "movie_rank", "movie_id", "score")


def _prune_neighbor_ratings(
    neighbors: DataFrame, neighbor_ratings: DataFrame, n_movies: int
) -> DataFrame:
    """Join neighbors to their ratings without replicating a heavy rater's full history per user.

    Movies rated by only one neighbor keep that neighbor's ranking. For a user's neighbor with the
    most ratings, it is therefore enough to take the movies the other neighbors rated, plus its top
    movies to a depth that guarantees `n_movies` rated by neither the user nor the other neighbors.
    """
    user_window = Window.partitionBy("user_id")
    n_neighbor_ratings = col("n_theirs")
    has_most_ratings = (
        row_number().over(user_window.orderBy(n_neighbor_ratings.desc(), "neighbor_id"))
        == 1
    )
    depth = (
        n_movies
        + col("n_own")
        + F.sum(n_neighbor_ratings).over(user_window)
        - n_neighbor_ratings
    )
    should_prune = has_most_ratings & (depth < n_neighbor_ratings)
    with_depth = materialize(neighbors.withColumn("depth", when(should_prune, depth)))
    heavy_neighbors = with_depth.filter(col("depth").isNotNull())
    unpruned_ratings = repartition_by_keys(
        with_depth.filter(col("depth").isNull()), "user_id"
    ).join(neighbor_ratings, "neighbor_id")

    heavy_neighbor_ratings = materialize(
        neighbor_ratings.join(heavy_neighbors, "neighbor_id", "left_semi")
    )
    sort_order = [desc("rating"), "movie_id"]
    ranked = with_group_position(
        heavy_neighbor_ratings, ["neighbor_id"], sort_order, "place", "n"
    )
    top_positions = heavy_neighbors.withColumn(
        "place", explode(sequence(lit(1), "depth"))
    )
    candidate_pairs = (
        top_positions.join(ranked.hint("merge"), ["neighbor_id", "place"])
        .select(*RATING_KEY)
        .union(unpruned_ratings.select(*RATING_KEY))
    )
    pruned_ratings = (
        candidate_pairs.distinct()
        .join(heavy_neighbors, "user_id")
        .join(heavy_neighbor_ratings, ["neighbor_id", "movie_id"])
    )
    return unpruned_ratings.unionByName(pruned_ratings)


def _with_rating_deviations(neighbors: DataFrame, train: DataFrame) -> DataFrame:
    means = build_mean_lookup(train, "user_id", "user_mean")
    return (
        neighbors.join(means.toDF("neighbor_id", "neighbor_mean"), "neighbor_id")
        .join(means, "user_id")
        .withColumn("deviation", col("neighbor_rating") - col("neighbor_mean"))
    )


def _weighted_deviation(condition: Column | None = None) -> Column:
    """Return the aggregate sum(weight * deviation) / sum(|weight|), or 0 if all weights are 0."""
    weight = col("weight") if condition is None else when(condition, col("weight"))
    return safe_divide(F.sum(weight * col("deviation")), F.sum(F.abs(weight)))


def _swap_users_and_movies(df: DataFrame) -> DataFrame:
    """Swap the `user_id` and `movie_id` columns."""
    return df.withColumns({"user_id": col("movie_id"), "movie_id": col("user_id")})
