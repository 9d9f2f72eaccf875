"""Hyperparameter tuning for the matrix factorization model, using RMSE on held-out ratings."""

import contextvars
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from tastemill.functions.stats import rmse
from tastemill.operators.prediction.factors import (
    FactorModel,
    FactorSettings,
    RatingMatrix,
)


@dataclass(frozen=True)
class Trial:
    """A trained model and its RMSE metrics. `n_pairs` counts the test ratings it could score."""

    model: FactorModel
    n_pairs: int
    train_rmse: float | None
    test_rmse: float | None


def run_grid_search(
    train: DataFrame,
    test: DataFrame,
    grid: Sequence[FactorSettings],
    parallelism: int = 3,
) -> list[Trial]:
    """Train a model for each entry of `grid` and return the trials by ascending test RMSE.

    Ties keep the order of `grid`. Up to `parallelism` models are trained concurrently.
    """
    error = col("score") - col("rating")

    def run_trial(settings: FactorSettings) -> Trial:
        model, train_rmse = matrix.factorize_measured(settings)
        n_pairs, test_rmse = model.score(test).agg(count(error), rmse(error)).first()
        return Trial(model, n_pairs, train_rmse, test_rmse)

    with RatingMatrix(train) as matrix, ThreadPoolExecutor(parallelism) as pool:
        # Each trial gets its own copy of the caller's job properties and scratch scope.
        inherit = inheritable_thread_target(train.sparkSession)
        futures = [
            pool.submit(contextvars.copy_context().run, inherit(run_trial), params)
            for params in grid
        ]
    return sorted(
        (future.result() for future in futures),
        key=lambda trial: trial.test_rmse or 0.0,
    )
