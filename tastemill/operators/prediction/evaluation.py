"""Evaluate predictions against ground-truth ratings."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_distinct, count_if, lit, sqrt, when

from tastemill.functions.stats import ERROR_BANDS, error_band, rmse
from tastemill.operators.ratings import RATING_KEY


def compute_prediction_errors(
    predictions: DataFrame, ground_truth: DataFrame
) -> DataFrame:
    """Inner-join predictions to their ground-truth `rating` and add the signed `error`."""
    joined = predictions.join(ground_truth.select(*RATING_KEY, "rating"), RATING_KEY)
    return joined.withColumn("error", col("prediction") - col("rating"))


def aggregate_error_bands(
    errors: DataFrame, *keys: str, count: str | None = None
) -> DataFrame:
    """Compute the additive totals `n_pairs` and `squared_error` per group and error band.

    `count` optionally names a column holding the number of predictions each row represents.
    """
    weight = col(count) if count else lit(1)
    error = col("error")
    return errors.groupBy(*keys, error_band(error).alias("band")).agg(
        F.sum(weight).alias("n_pairs"),
        F.sum(weight * error * error).alias("squared_error"),
    )


def build_error_band_report(totals: DataFrame, *keys: str) -> DataFrame:
    """Report each non-empty band's `n_pairs` and its group's `rmse` from `aggregate_error_bands`."""
    group_window = Window.partitionBy(*keys)
    mse = F.sum("squared_error").over(group_window) / F.sum("n_pairs").over(
        group_window
    )
    return totals.select(*keys, "band", "n_pairs", sqrt(mse).alias("rmse"))


def compute_error_metrics(errors: DataFrame, *keys: str) -> DataFrame:
    """Compute `n_pairs`, `rmse`, mean absolute error (`mae`) and mean error (`bias`) per group."""
    error = col("error")
    return errors.groupBy(*keys).agg(
        F.count("*").alias("n_pairs"),
        rmse(error).alias("rmse"),
        avg(F.abs(error)).alias("mae"),
        avg(error).alias("bias"),
    )


def compute_ranking_metrics(
    recommendations: DataFrame, relevant_pairs: DataFrame, *keys: str
) -> DataFrame:
    """Evaluate ranked recommendations against the distinct held-out pairs in `relevant_pairs`.

    Returns, per group: users with recommendations (`n_users`), distinct movies recommended
    (`n_movies`), `n_hits`, hits as a fraction of recommendations (`precision`) and `mean_hit_rank`.
    """
    is_hit = col("hit").isNotNull()
    return (
        recommendations.join(
            relevant_pairs.select(*RATING_KEY, lit(True).alias("hit")),
            RATING_KEY,
            "left",
        )
        .groupBy(*keys)
        .agg(
            count_if(col("movie_rank") == 1).alias("n_users"),
            count_distinct("movie_id").alias("n_movies"),
            count_if(is_hit).alias("n_hits"),
            avg(is_hit.cast("double")).alias("precision"),
            avg(when(is_hit, col("movie_rank"))).alias("mean_hit_rank"),
        )
    )


@dataclass(frozen=True)
class Accuracy:
    """Counts per non-empty error band, in band order, and the RMSE (None if nothing was scored)."""

    bands: dict[str, int]
    rmse: float | None

    @classmethod
    def of(cls, errors: DataFrame) -> "Accuracy":
        """Summarize the output of `compute_prediction_errors`."""
        rows = aggregate_error_bands(errors).take(len(ERROR_BANDS))
        if not rows:
            return cls({}, None)
        counts = {row.band: row.n_pairs for row in rows}
        mse = sum(row.squared_error for row in rows) / sum(counts.values())
        return cls(
            {band: counts[band] for band in ERROR_BANDS if band in counts}, mse**0.5
        )

    def lines(self) -> list[str]:
        """Format the report lines: `band:count` for each band, then `RMSE = value`."""
        band_lines = [f"{band}:{n_pairs}" for band, n_pairs in self.bands.items()]
        return [*band_lines, f"RMSE = {'NaN' if self.rmse is None else self.rmse}"]
