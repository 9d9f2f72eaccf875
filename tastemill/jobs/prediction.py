"""Jobs that read CSV ratings and test pairs, write a CSV of predictions and report their accuracy.

Invalid lines are counted and written to `<output>.quarantine`; with `strict` they fail the job
before anything else is written.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, posexplode, when

from tastemill.jobs.screening import Screening
from tastemill.operators.prediction.backtest import (
    has_valid_timestamp,
    backtest_by_year,
)
from tastemill.operators.prediction.collaborative import (
    NEIGHBORHOOD_SIZE,
    predict_user_based,
)
from tastemill.operators.prediction.evaluation import (
    Accuracy,
    build_error_band_report,
    aggregate_error_bands,
    compute_prediction_errors,
)
from tastemill.operators.prediction.factors import FactorModel, FactorSettings
from tastemill.operators.ratings import RATING_KEY, Holdout
from tastemill.plans.scratch import materialize
from tastemill.sources.delimited import (
    BACKTEST_HEADER,
    CSV_HALF_STARS,
    CSV_TEST_PAIRS,
    PREDICTIONS_HEADER,
    ScreenedLines,
)
from tastemill.sources.lines import OK
from tastemill.sources.sinks import validate_output_paths, write_csv, write_text


@dataclass(frozen=True)
class PredictionResult:
    """The `predictions` with their source, accuracy metrics and input validation results."""

    predictions: DataFrame
    accuracy: Accuracy
    screening: Screening

    @property
    def n_invalid(self) -> int:
        """The number of rating lines rejected as invalid."""
        counts = self.screening.inputs["ratings"].counts
        return sum(counts.values()) - counts.get(OK, 0)

    def lines(self) -> list[str]:
        """Return the run summary as lines of text."""
        return [
            *self.accuracy.lines(),
            f"Ratings left out as invalid: {self.n_invalid}",
        ]


@dataclass(frozen=True)
class BacktestResult:
    """The materialized output of `backtest_by_year` and the validation results for the ratings."""

    predictions: DataFrame
    screening: Screening


def predict_by_factors(
    spark: SparkSession,
    ratings: str,
    pairs: str,
    output: str,
    settings: FactorSettings = FactorSettings(),
    model_output: str | None = None,
    single_file: bool = False,
    strict: bool = False,
) -> PredictionResult:
    """Hold out the pairs, train a factor model on the remaining ratings and predict every pair."""
    if model_output:
        validate_output_paths(spark, [output, model_output], [ratings, pairs])

    def predict(holdout: Holdout) -> DataFrame:
        model = FactorModel.train(holdout.train, settings)
        if model_output:
            model.save(model_output)
        return model.predict(holdout.pairs, holdout.train).drop("baseline")

    return _run_prediction(spark, ratings, pairs, output, single_file, strict, predict)


def predict_by_neighbors(
    spark: SparkSession,
    ratings: str,
    pairs: str,
    output: str,
    k: int = NEIGHBORHOOD_SIZE,
    legacy: bool = False,
    single_file: bool = False,
    strict: bool = False,
) -> PredictionResult:
    """Hold out the pairs and predict each from the `k` most similar users who rated its movie."""

    def predict(holdout: Holdout) -> DataFrame:
        return predict_user_based(holdout.train, holdout.pairs, k, legacy)

    return _run_prediction(spark, ratings, pairs, output, single_file, strict, predict)


def backtest_neighbors(
    spark: SparkSession,
    ratings: str,
    output: str,
    report_output: str,
    k: int = NEIGHBORHOOD_SIZE,
    single_file: bool = False,
    strict: bool = False,
) -> BacktestResult:
    """Predict each year's new ratings from earlier years. Write every prediction with its year
    and actual rating, and a report of each year's error bands and RMSE.

    Ratings without a timestamp in the years 1970 to 2099 are rejected as invalid.
    """

    def flag_invalid_timestamps(lines: DataFrame) -> DataFrame:
        is_bad_time = (col("status") == OK) & ~has_valid_timestamp().eqNullSafe(True)
        return lines.withColumn(
            "status", when(is_bad_time, "bad_time").otherwise(col("status"))
        )

    validate_output_paths(spark, [output, report_output], [ratings])
    columns = CSV_HALF_STARS.names
    rating_lines = ScreenedLines.read(
        spark, ratings, CSV_HALF_STARS, columns, flag_invalid_timestamps
    )
    screening = Screening.enforce(output, strict, ratings=rating_lines)

    predictions = materialize(backtest_by_year(rating_lines.usable(), k))
    write_csv(
        predictions, output, BACKTEST_HEADER, ["test_year", *RATING_KEY], single_file
    )
    errors = predictions.withColumn("error", col("prediction") - col("rating"))
    report = build_error_band_report(
        aggregate_error_bands(errors, "test_year"), "test_year"
    )
    header = {name: name for name in report.columns}
    write_csv(report, report_output, header, ["test_year", "band"], single_file=True)
    return BacktestResult(predictions, screening)


def write_accuracy(spark: SparkSession, accuracy: Accuracy, output: str) -> None:
    """Write the accuracy report as a single text file."""
    lines = posexplode(lit(accuracy.lines())).alias("place", "line")
    write_text(
        spark.range(1, numPartitions=1).select(lines),
        output,
        ["place"],
        single_file=True,
    )


def _run_prediction(
    spark: SparkSession,
    ratings: str,
    pairs: str,
    output: str,
    single_file: bool,
    strict: bool,
    predict: Callable[[Holdout], DataFrame],
) -> PredictionResult:
    validate_output_paths(spark, [output], [ratings, pairs])
    rating_lines = ScreenedLines.read(
        spark, ratings, CSV_HALF_STARS, CSV_HALF_STARS.names
    )
    pair_lines = ScreenedLines.read(spark, pairs, CSV_TEST_PAIRS, RATING_KEY)
    screening = Screening.enforce(
        output, strict, ratings=rating_lines, pairs=pair_lines
    )

    holdout = Holdout.split(rating_lines.usable(), pair_lines.usable())
    predictions = materialize(predict(holdout))
    write_csv(predictions, output, PREDICTIONS_HEADER, RATING_KEY, single_file)
    accuracy = Accuracy.of(compute_prediction_errors(predictions, holdout.test))
    return PredictionResult(predictions, accuracy, screening)
