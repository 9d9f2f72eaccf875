"""Pearson correlation from additive sums, and error metrics for rating prediction."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    floor,
    greatest,
    least,
    lit,
    sqrt,
    try_divide,
    when,
)

# Weights, predictions and distances are rounded before comparison, so that floating-point
# summation order cannot affect tie-breaking.
COMPARISON_DECIMALS = 9

# Labels of the absolute-error bands in the evaluation reports, in order.
ERROR_BANDS = (">=0 and <1", ">=1 and <2", ">=2 and <3", ">=3 and <4", ">=4")

# A variance this small relative to the sum of squares is rounding error and is treated as zero.
ZERO_VARIANCE_TOLERANCE = 1e-13


def round_for_comparison(value: Column) -> Column:
    """Round a value to the precision used to detect ties."""
    return F.round(value, COMPARISON_DECIMALS)


def safe_divide(numerator: Column, denominator: Column, default: float = 0.0) -> Column:
    """Return the quotient, or `default` if the denominator is zero or either operand is null."""
    return coalesce(try_divide(numerator, denominator), lit(default))


def correlation_terms(x: Column, y: Column) -> dict[str, Column]:
    """Return the per-row terms to sum for `pearson`, which also needs an `n_common` count."""
    return {"sum_x": x, "sum_y": y, "sum_xx": x * x, "sum_yy": y * y, "sum_xy": x * y}


def pearson() -> Column:
    """Compute Pearson correlation from summed `correlation_terms`; 0 if either side is constant.

    The sums support partial aggregation and, unlike `corr`, cannot fail on a user whose ratings
    have zero variance.
    """
    n = col("n_common")

    def nonzero_variance(sum_col: str, sum_sq_col: str) -> Column:
        scaled_variance = n * col(sum_sq_col) - col(sum_col) * col(sum_col)
        return when(
            scaled_variance > n * col(sum_sq_col) * ZERO_VARIANCE_TOLERANCE,
            scaled_variance,
        )

    covariance = n * col("sum_xy") - col("sum_x") * col("sum_y")
    correlation = safe_divide(
        covariance,
        sqrt(nonzero_variance("sum_x", "sum_xx") * nonzero_variance("sum_y", "sum_yy")),
    )
    return greatest(lit(-1.0), least(lit(1.0), round_for_comparison(correlation)))


def error_band_index(error: Column) -> Column:
    """Return the `ERROR_BANDS` index for the absolute value of a prediction error."""
    return least(floor(F.round(F.abs(error), 6)), lit(len(ERROR_BANDS) - 1)).cast("int")


def error_band(error: Column) -> Column:
    """Return the `ERROR_BANDS` label for the absolute value of a prediction error."""
    return lit(list(ERROR_BANDS))[error_band_index(error)]


def rmse(error: Column) -> Column:
    """Aggregate function: return the root mean squared error."""
    return sqrt(avg(error * error))


def total(value: str | Column) -> Column:
    """Aggregate function: return the sum, or 0 instead of null for empty input."""
    return coalesce(F.sum(value), lit(0))
