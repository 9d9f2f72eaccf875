"""Export ratings and holdout pairs in the input formats of the prediction and graph jobs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tastemill.errors import DataQualityError
from tastemill.operators.ratings import (
    HALF_STAR_SCALE,
    RATING_KEY,
    WHOLE_STAR_SCALE,
    Holdout,
    draw_holdout_pairs,
    get_latest_ratings,
    filter_valid_ratings,
)
from tastemill.plans.scratch import materialize
from tastemill.sources.delimited import PAIRS_HEADER, RATINGS_HEADER
from tastemill.sources.lines import read_numbered_lines
from tastemill.sources.sinks import write_csv, write_table


def export_ratings(
    ratings: DataFrame, output: str, single_file: bool = False
) -> DataFrame:
    """Write the latest whole-star rating per user and movie as sorted CSV files with headers.

    Reads the files back to verify the row count, and returns their data lines with a zero-based
    `line_index`.
    """
    latest_df = get_latest_ratings(ratings, WHOLE_STAR_SCALE)
    latest_df = latest_df.withColumn("rating", col("rating").cast("double"))
    n_written = write_csv(
        materialize(latest_df), output, RATINGS_HEADER, RATING_KEY, single_file
    )

    lines = read_numbered_lines(ratings.sparkSession, output).filter(col("line_no") > 1)
    if (n_read := lines.count()) != n_written:
        raise DataQualityError(
            f"wrote {n_written} ratings to {output} but read {n_read} back"
        )
    return lines.select(
        (col("line_id") - col("file_no") - 1).alias("line_index"), "line"
    )


def export_holdout_pairs(
    ratings: DataFrame,
    output: str,
    one_in: int = 5,
    seed: int = 0,
    single_file: bool = False,
) -> DataFrame:
    """Deterministically sample each user's movies, write the pairs as CSV and return them."""
    holdout_pairs = materialize(
        draw_holdout_pairs(filter_valid_ratings(ratings, HALF_STAR_SCALE), one_in, seed)
    )
    write_csv(holdout_pairs, output, PAIRS_HEADER, RATING_KEY, single_file)
    return holdout_pairs


def export_split(holdout: Holdout, train_output: str, test_output: str) -> DataFrame:
    """Write separate training and test tables; return their union with `split` and `coverage`."""
    train_df = write_table(holdout.train, train_output).withColumn(
        "split", lit("train")
    )
    test_df = write_table(holdout.coverage(), test_output).withColumn(
        "split", lit("test")
    )
    return train_df.unionByName(test_df, allowMissingColumns=True)
