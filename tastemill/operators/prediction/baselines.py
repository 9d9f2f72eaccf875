"""Mean-based baseline predictors that a model should outperform."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, coalesce, col, lit, stack

from tastemill.operators.means import NEUTRAL_RATING
from tastemill.operators.prediction.factors import RatingMatrix
from tastemill.operators.ratings import RATING_KEY, explode_by_entity
from tastemill.plans.scratch import materialize
from tastemill.plans.skew import join_lookups

# Fallback for user-based predictors when neither the user nor the movie is in the training data.
COLD_START_RATING = 2.3


def with_means(pairs: DataFrame, ratings: DataFrame) -> DataFrame:
    """Add each pair's `user_mean` and `movie_mean`, computed in a single pass over `ratings`."""
    grouped = explode_by_entity(ratings, "rating").groupBy("entity", "entity_id")
    means = materialize(grouped.agg(avg("rating")))

    def select_means(entity: str) -> DataFrame:
        entity_means = means.filter(col("entity") == entity).drop("entity")
        return entity_means.toDF(f"{entity}_id", f"{entity}_mean")

    return join_lookups(
        pairs, user_id=select_means("user"), movie_id=select_means("movie")
    )


def predict_from_means(train: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return two rows per pair, one per `predictor`. 'movie_mean' falls back to `NEUTRAL_RATING`;
    'user_mean' falls back to the movie's mean, then to `COLD_START_RATING`."""
    movie_prediction = coalesce("movie_mean", lit(NEUTRAL_RATING))
    user_prediction = coalesce("user_mean", "movie_mean", lit(COLD_START_RATING))
    stacked = stack(
        lit(2), lit("movie_mean"), movie_prediction, lit("user_mean"), user_prediction
    )
    return with_means(pairs, train).select(
        *pairs.columns, stacked.alias("predictor", "prediction")
    )


def predict_from_biases(
    train: DataFrame,
    pairs: DataFrame,
    n_iterations: int = 10,
    matrix: RatingMatrix | None = None,
) -> DataFrame:
    """Predict the global mean plus a user bias and a movie bias.

    Each iteration sets every movie's bias to its mean residual, then does the same for users. Ids
    with no training ratings have bias 0. Pass an existing `matrix` of `train` to avoid rebuilding it.
    """
    if n_iterations < 1:
        raise ValueError("sweeps must be at least 1")
    global_mean = train.agg(coalesce(avg("rating"), lit(NEUTRAL_RATING))).first()[0]
    bias = avg(col("rating") - global_mean).alias("offset")
    initial_biases = materialize(train.groupBy(col("movie_id").alias("id")).agg(bias))
    with RatingMatrix.of(
        matrix or train.dropna(subset=[*RATING_KEY, "rating"])
    ) as rating_matrix:
        user_biases, movie_biases = rating_matrix.offsets(
            global_mean, initial_biases, n_iterations
        )

    user_biases = user_biases.toDF("user_id", "user_offset")
    movie_biases = movie_biases.toDF("movie_id", "movie_offset")
    return (
        join_lookups(pairs, user_id=user_biases, movie_id=movie_biases)
        .fillna(0.0, ["user_offset", "movie_offset"])
        .select(
            *RATING_KEY,
            (global_mean + col("user_offset") + col("movie_offset")).alias(
                "prediction"
            ),
        )
    )
