"""Load raw text files into typed tables and quarantine invalid lines."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, max_by, struct

from tastemill.errors import DataQualityError
from tastemill.operators.ratings import RATING_KEY
from tastemill.plans.ordering import with_row_index
from tastemill.sources import lines as formats
from tastemill.sources.lines import OK, LineFormat, read_numbered_lines
from tastemill.sources.sinks import validate_output_paths, write_table


def get_latest_records(
    good: DataFrame, line_format: LineFormat, order_col: str
) -> DataFrame:
    """Deduplicate on the format's first field, keeping the whole latest record by `order_col`."""
    key_col, *value_cols = line_format.names
    latest_record = max_by(struct(*value_cols), order_col).alias("last")
    latest_df = good.groupBy(key_col).agg(latest_record, count("*").alias("n_lines"))
    return latest_df.select(key_col, "last.*", "n_lines")


def quarantine(rejected_df: DataFrame, output: str, strict: bool) -> DataFrame:
    """Store rejected lines in `<output>.quarantine`; with `strict`, stop if there are any."""
    path = f"{output.rstrip('/')}.quarantine"
    quarantined_df = write_table(rejected_df, path)
    if strict and (example := quarantined_df.first()):
        raise DataQualityError(
            f"rejected lines are in {path}, such as {example.line!r}"
            f" of {example.file_name} ({example.status})"
        )
    return quarantined_df


@dataclass(frozen=True)
class LoadResult:
    """The typed `table` written by a load, and the `rejected` lines with their text and status."""

    table: DataFrame
    rejected: DataFrame

    def verdicts(self) -> DataFrame:
        """Return every line with its status and typed fields. Requires `line_id` in `table`."""
        valid_df = self.table.withColumn("status", lit(OK))
        return self.rejected.select("line_id", "status").unionByName(
            valid_df, allowMissingColumns=True
        )


@dataclass(frozen=True)
class Loader:
    """Loads one file type: parses it with `line_format` and transforms valid rows with `shape`."""

    line_format: LineFormat
    shape: Callable[[DataFrame, LineFormat], DataFrame]

    def run(
        self, spark: SparkSession, source: str, output: str, strict: bool = False
    ) -> LoadResult:
        """Load the text files at `source`."""
        validate_output_paths(spark, [output], [source])
        return self.load(read_numbered_lines(spark, source), output, strict)

    def load(self, lines: DataFrame, output: str, strict: bool = False) -> LoadResult:
        """Load numbered lines. With `strict`, raise on invalid lines before modifying `output`."""
        lines = lines.select("line_id", "file_name", "line_no", "line")
        parsed_df = self.line_format.parse(lines)
        is_valid = col("status") == OK
        invalid_df = parsed_df.filter(~is_valid).select(*lines.columns, "status")
        rejected_df = quarantine(invalid_df, output, strict)
        valid_df = parsed_df.filter(is_valid).select("line_id", *self.line_format.names)
        return LoadResult(
            write_table(self.shape(valid_df, self.line_format), output), rejected_df
        )


def _keep_all_lines(good: DataFrame, _: LineFormat) -> DataFrame:
    return good


def _deduplicate_by_id(good: DataFrame, line_format: LineFormat) -> DataFrame:
    return get_latest_records(good, line_format, "line_id")


def _deduplicate_pairs(good: DataFrame, _: LineFormat) -> DataFrame:
    return good.groupBy(*RATING_KEY).agg(count("*").alias("n_lines"))


def _add_point_index(good: DataFrame, _: LineFormat) -> DataFrame:
    return with_row_index(good, ["line_id"], "point_index").select(
        "point_index", *good.columns
    )


LOADERS = {
    "dat-ratings": Loader(formats.DAT_RATINGS, _keep_all_lines),
    "dat-users": Loader(formats.DAT_USERS, _deduplicate_by_id),
    "dat-movies": Loader(formats.DAT_MOVIES, _deduplicate_by_id),
    "csv-ratings": Loader(formats.CSV_RATINGS, _keep_all_lines),
    "csv-pairs": Loader(formats.CSV_PAIRS, _deduplicate_pairs),
    "csv-points": Loader(formats.CSV_POINTS, _add_point_index),
}
