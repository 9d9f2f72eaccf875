"""Queries that train, apply and tune a matrix factorization model on the half-star ratings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from tastemill.functions.stats import ERROR_BANDS, error_band_index, rmse
from tastemill.operators.prediction.evaluation import compute_prediction_errors
from tastemill.operators.prediction.factors import FactorModel, FactorSettings
from tastemill.operators.prediction.top_scores import recommend_top_movies
from tastemill.operators.prediction.tuning import run_grid_search
from tastemill.operators.ratings import WHOLE_STAR_SCALE, get_latest_ratings
from tastemill.plans.scratch import scratch_path
from tastemill.queries.inputs import load_holdout
from tastemill.sources.tables import load_table


def _load_stored_model(spark: SparkSession, folder: str) -> FactorModel:
    path = scratch_path(spark, "model")
    FactorModel.train(load_holdout(spark, folder).train).save(path)
    return FactorModel.load(spark, path)


def factor_model_training(spark: SparkSession, folder: str) -> DataFrame:
    """Train, save and reload the model, then return its user and movie factors."""
    model = _load_stored_model(spark, folder)
    return model.in_columns(model.vectors)


def factor_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predict a rating for each holdout pair, falling back to the movie mean for cold starts."""
    holdout = load_holdout(spark, folder)
    return (
        FactorModel.train(holdout.train)
        .predict(holdout.pairs, holdout.train)
        .drop("baseline")
    )


def factor_error_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report error band counts, RMSE and movie-mean baseline RMSE by prediction source."""
    holdout = load_holdout(spark, folder)
    predictions = FactorModel.train(holdout.train).predict(holdout.test, holdout.train)
    band_index = error_band_index(col("error"))
    return (
        compute_prediction_errors(predictions, holdout.test)
        .groupBy("source")
        .agg(
            count("*").alias("n_pairs"),
            *[
                count_if(band_index == i).alias(f"n_band_{i}")
                for i in range(len(ERROR_BANDS))
            ],
            rmse(col("error")).alias("rmse"),
            rmse(col("baseline") - col("rating")).alias("baseline_rmse"),
        )
    )


def factor_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend the ten highest-scoring unrated movies for each user."""
    train = load_holdout(spark, folder).train
    return recommend_top_movies(FactorModel.train(train), train)


def factor_parameter_search(spark: SparkSession, folder: str) -> DataFrame:
    """Grid search rank and regularization, save the best model and return each trial's RMSE."""
    holdout = load_holdout(spark, folder)
    param_grid = [
        FactorSettings(rank, regularization=reg)
        for rank in (2, 5, 10)
        for reg in (0.01, 0.1)
    ]
    trials = run_grid_search(holdout.train, holdout.test, param_grid)
    trials[0].model.save(scratch_path(spark, "model"))
    rows = [
        (
            trial.model.settings.rank,
            str(trial.model.settings.regularization),
            trial.n_pairs,
            trial.train_rmse,
            trial.test_rmse,
            trial is trials[0],
        )
        for trial in trials
    ]
    return spark.createDataFrame(
        rows,
        "factor_rank int, regularization string, n_pairs bigint,"
        " train_rmse double, test_rmse double, is_best boolean",
    )


def factor_fold_in(spark: SparkSession, folder: str) -> DataFrame:
    """Compute factors for `star_ratings` users missing from the saved model, without retraining."""
    model = _load_stored_model(spark, folder)
    latest_ratings = get_latest_ratings(
        load_table(spark, folder, "star_ratings"), WHOLE_STAR_SCALE
    )
    return model.in_columns(model.fold_in(latest_ratings))
