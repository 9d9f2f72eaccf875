"""Jobs that read raw `::`-delimited files and write a sorted CSV of mean ratings by gender."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat_ws,
    count,
    lit,
    octet_length,
    when,
)

from tastemill.functions.text import format_mean
from tastemill.jobs.loading import get_latest_records, quarantine
from tastemill.operators.means import mean_from_totals, compute_rating_totals
from tastemill.plans.limits import BROADCAST_BYTES, KEY_ROWS
from tastemill.plans.scratch import materialize, materialize_with_metrics
from tastemill.plans.skew import HotKeys
from tastemill.sources.lines import (
    DAT_MOVIES,
    DAT_RATINGS,
    DAT_USERS,
    OK,
    LineFormat,
    read_lines,
)
from tastemill.sources.sinks import validate_output_paths, write_text

MeanFormatter = Callable[[Column], Column]

# Estimated in-memory size of a dimension row, excluding its attribute value.
_ROW_BYTES = 48
# Expected number of sampled lines for a key at the hot-key threshold, when detecting keys to salt.
_SAMPLED_LINES = 100


def write_movie_gender_means(
    spark: SparkSession,
    users: str,
    ratings: str,
    output: str,
    strict: bool = False,
    single_file: bool = False,
    mean_format: MeanFormatter = format_mean,
) -> DataFrame:
    """Write `movie_id,gender,mean` lines, sorted by movie and gender, and return them.

    Invalid lines and ratings from unknown users are quarantined; with `strict` they fail the job.
    """
    validate_output_paths(spark, [output], [users, ratings])
    dimensions = [_DimensionFile(spark, users, DAT_USERS, "gender", "unknown_user")]
    return _write_means_report(
        spark, ratings, dimensions, "movie_id", output, strict, single_file, mean_format
    )


def write_genre_gender_means(
    spark: SparkSession,
    users: str,
    ratings: str,
    movies: str,
    output: str,
    strict: bool = False,
    single_file: bool = False,
    mean_format: MeanFormatter = format_mean,
) -> DataFrame:
    """Write `genres,gender,mean` lines, one per full genre string and gender, and return them.

    Invalid lines and ratings with an unknown user or movie are quarantined; with `strict` they fail
    the job.
    """
    validate_output_paths(spark, [output], [users, ratings, movies])
    dimensions = [
        _DimensionFile(spark, users, DAT_USERS, "gender", "unknown_user"),
        _DimensionFile(spark, movies, DAT_MOVIES, "genres", "unknown_movie"),
    ]
    return _write_means_report(
        spark, ratings, dimensions, "genres", output, strict, single_file, mean_format
    )


class _DimensionFile:
    """A users or movies dimension file, used to enrich each rating with one attribute."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        line_format: LineFormat,
        attribute: str,
        missing_status: str,
    ) -> None:
        parsed = line_format.parse(read_lines(spark, path))
        is_valid = col("status") == OK
        self._key = line_format.names[0]
        self._attribute = attribute
        self._if_missing = missing_status
        latest = get_latest_records(parsed.filter(is_valid), line_format, "position")
        self._values, metrics = materialize_with_metrics(
            latest.select(self._key, attribute),
            size=F.sum(octet_length(attribute) + _ROW_BYTES),
        )
        self._is_small = (metrics["size"] or 0) <= BROADCAST_BYTES.of(latest)
        self.rejected = parsed.filter(~is_valid).select(
            "file_name", "line", "status", lit(1)
        )

    def describe(self, ratings: DataFrame, lines: DataFrame) -> DataFrame:
        """Join the attribute to the ratings parsed from `lines` and mark unmatched rows rejected.

        A small dimension is broadcast. Otherwise the lines are sampled to find hot keys to salt.
        """
        if self._is_small:
            joined = ratings.join(broadcast(self._values), self._key, "left")
        else:
            scale_factor = max(KEY_ROWS.of(lines) // _SAMPLED_LINES, 1)
            sample = DAT_RATINGS.parse(lines.sample(1 / scale_factor, seed=0))
            hot_keys = HotKeys.find(sample, self._key, count("*") * scale_factor)
            joined = hot_keys.join(ratings, self._values, "left")
        is_unmatched = (col("status") == OK) & col(self._attribute).isNull()
        status = when(is_unmatched, self._if_missing).otherwise(col("status"))
        return joined.withColumn("status", status)


def _write_means_report(
    spark: SparkSession,
    ratings: str,
    dimensions: list[_DimensionFile],
    key: str,
    output: str,
    strict: bool,
    single_file: bool,
    mean_format: MeanFormatter,
) -> DataFrame:
    lines = read_lines(spark, ratings).drop("position")
    rows = DAT_RATINGS.parse(lines)
    for dimension in dimensions:
        rows = dimension.describe(rows, lines)

    # Group valid lines by key and invalid ones by raw text, so the ratings are parsed only once.
    is_valid = col("status") == OK
    rows = rows.withColumns(
        {name: when(~is_valid, col(name)) for name in ("file_name", "line")}
    )
    totals = materialize(
        compute_rating_totals(rows, key, "gender", "status", "file_name", "line")
    )

    rejected = totals.filter(~is_valid).withColumnRenamed("n_ratings", "n_lines")
    rejected = rejected.select("file_name", "line", "status", "n_lines")
    for dimension in dimensions:
        rejected = rejected.union(dimension.rejected)
    quarantine(rejected, output, strict)

    line = concat_ws(",", key, "gender", mean_format(col("avg_rating")))
    report = (
        totals.filter(is_valid)
        .select(key, "gender", mean_from_totals())
        .withColumn("line", line)
    )
    write_text(report, output, [key, "gender"], single_file)
    return report
