"""Queries that compare rating predictors and recommenders on a shared holdout set."""

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tastemill.operators.prediction import baselines, collaborative
from tastemill.operators.prediction.evaluation import (
    compute_error_metrics,
    compute_ranking_metrics,
    compute_prediction_errors,
)
from tastemill.operators.prediction.factors import FactorModel, RatingMatrix
from tastemill.operators.prediction.neighborhoods import Audience
from tastemill.operators.prediction.top_scores import recommend_top_movies
from tastemill.operators.ratings import RATING_KEY
from tastemill.plans.scratch import materialize
from tastemill.queries.inputs import load_holdout

LIKED_RATING = 4.0


def _union_with_labels(
    results: dict[str, DataFrame], label: str, value: str
) -> DataFrame:
    labeled_results = [
        materialize(result.select(*RATING_KEY, value)).withColumn(label, lit(name))
        for name, result in results.items()
    ]
    return functools.reduce(DataFrame.unionByName, labeled_results)


def predictor_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each predictor's error metrics on the full test set, including fallbacks."""
    holdout = load_holdout(spark, folder)
    train, pairs = holdout.train, holdout.pairs
    with RatingMatrix(train) as matrix:
        bias_predictions = baselines.predict_from_biases(train, pairs, matrix=matrix)
        model = FactorModel.train(matrix)
    audience = Audience(train, pairs)
    predictions_by_model = {
        "bias": bias_predictions,
        "user_neighbors": collaborative.predict_user_based(
            train, pairs, audience=audience
        ),
        "legacy_neighbors": collaborative.predict_user_based(
            train, pairs, legacy=True, audience=audience
        ),
        "movie_neighbors": collaborative.movie_based_predictions(train, pairs),
        "factors": model.predict(pairs, train),
    }
    predictions = _union_with_labels(predictions_by_model, "predictor", "prediction")
    predictions = predictions.unionByName(baselines.predict_from_means(train, pairs))
    return compute_error_metrics(
        compute_prediction_errors(predictions, holdout.test), "predictor"
    )


def recommender_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each recommender's top-10 ranking metrics; test ratings of 4 or more are relevant."""
    holdout = load_holdout(spark, folder)
    recommendations_by_model = {
        "neighbors": collaborative.recommend_movies(holdout.train),
        "factors": recommend_top_movies(
            FactorModel.train(holdout.train), holdout.train
        ),
    }
    relevant_ratings = holdout.test.filter(col("rating") >= LIKED_RATING)
    return compute_ranking_metrics(
        _union_with_labels(recommendations_by_model, "recommender", "movie_rank"),
        relevant_ratings,
        "recommender",
    )
