"""Readers and parsers for raw text files, with a validation status for each line.

Nothing is trimmed or unquoted, so titles are preserved exactly and malformed lines are flagged.
"""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    get,
    lit,
    monotonically_increasing_id,
    size,
    split,
    struct,
    when,
)

from tastemill.functions.text import parse_as, without_carriage_return
from tastemill.plans.scratch import materialize
from tastemill.sources.tables import MEASUREMENTS, stream_options

OK = "ok"

# Only a line feed ends a line; a carriage return inside a line is data.
_TEXT_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": "true"}
_TEXT_SCHEMA = "line string"


def file_position() -> Column:
    """Return a sort key that orders rows of a file scan by file name, then position in the file."""
    return struct(
        col("_metadata.file_path").alias("file_name"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("serial"),
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read UTF-8 text files as `file_name`, `line` and `position` (see `file_position`)."""
    text_df = spark.read.schema(_TEXT_SCHEMA).options(**_TEXT_OPTIONS).text(path)
    file_name = col("_metadata.file_path").alias("file_name")
    return text_df.select(file_name, "line", file_position().alias("position"))


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as `line_id`, `file_no`, `file_name`, `line_no` and `line`.

    All numbers start at 1. `line_no` is per file; the others are global, in file name order. They
    are derived from per-block line counts, so a large file can still be read in parallel.
    """
    lines = materialize(read_lines(spark, path).select("position.*", "line"))
    block_stats = lines.groupBy("file_name", "block").agg(
        count("*").alias("n_lines"), F.max("serial").alias("last_serial")
    )
    # Safe to collect: one row per block is no larger than the split list used to plan the scan.
    blocks = block_stats.toArrow().sort_by(
        [("file_name", "ascending"), ("block", "ascending")]
    )
    counts = blocks.to_pandas()
    by_file = counts.groupby("file_name", sort=False)
    offsets = {
        "file_no": by_file.ngroup() + 1,
        "id_shift": counts.n_lines.cumsum() - counts.last_serial,
        "no_shift": by_file.n_lines.cumsum() - counts.last_serial,
    }
    for name, values in offsets.items():
        blocks = blocks.append_column(name, pa.array(values, pa.int64()))
    return lines.join(spark.createDataFrame(blocks), ["file_name", "block"]).select(
        (col("serial") + col("id_shift")).alias("line_id"),
        "file_no",
        "file_name",
        (col("serial") + col("no_shift")).alias("line_no"),
        "line",
    )


def stream_lines(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream new text files from a directory as `file_name` and `line`."""
    reader = spark.readStream.schema(_TEXT_SCHEMA)
    text_df = reader.options(**_TEXT_OPTIONS, **stream_options(files_per_batch)).text(
        folder
    )
    return text_df.select(col("_metadata.file_path").alias("file_name"), "line")


@dataclass(frozen=True)
class Field:
    """One field of a line. `reject_as`, if set, is the line's status when `parse` returns null."""

    name: str
    parse: Callable[[Column], Column]
    reject_as: str | None = None


@dataclass(frozen=True)
class LineFormat:
    """The declared schema of a delimited text format."""

    separator: str
    fields: tuple[Field, ...]
    has_header: bool = False

    @property
    def names(self) -> list[str]:
        """The field names, in order."""
        return [field.name for field in self.fields]

    def parse(self, lines: DataFrame) -> DataFrame:
        """Add a `status` and the typed fields to `lines`. Fields are null unless the status is ok.

        Status precedence is `blank`, `field_count`, each field's `reject_as`, then `ok`.
        Header lines are identified by `line_no` and dropped without validation.
        """
        if self.has_header:
            lines = lines.where(col("line_no") != 1)
        text = without_carriage_return(coalesce("line", lit("")))
        # `explode` forces a single evaluation. A plain column would be inlined into every
        # downstream filter, splitting the line again each time.
        split_expr = explode(array(split(text, re.escape(self.separator))))
        tokens = col("_pieces")
        parsed = {
            field.name: field.parse(get(tokens, i))
            for i, field in enumerate(self.fields)
        }

        status = when(tokens == array(lit("")), "blank")
        status = status.when(size(tokens) != len(self.fields), "field_count")
        for field in self.fields:
            if field.reject_as:
                status = status.when(col(field.name).isNull(), field.reject_as)

        typed_cols = [
            when(col("status") == OK, col(name)).alias(name) for name in self.names
        ]
        return (
            lines.withColumn("_pieces", split_expr)
            .withColumns(parsed)
            .withColumn("status", explode(array(status.otherwise(OK))))
            .select(*lines.columns, "status", *typed_cols)
        )


def _parse_raw(field: Column) -> Column:
    return field


def _parse_id(field: Column) -> Column:
    return parse_as(field, "[0-9]{1,18}", "bigint")


def _code(field: Column) -> Column:
    return parse_as(field, "[0-9]{1,9}", "int")


def _parse_whole_stars(field: Column) -> Column:
    return parse_as(field, "[1-5]", "int")


def _parse_half_stars(field: Column) -> Column:
    rating = parse_as(field, r"[0-9]+(\.[0-9]+)?", "double")
    return when(rating.between(0.5, 5.0), rating)


def _parse_measurement(field: Column) -> Column:
    return parse_as(field, r"-?[0-9]{1,18}(\.[0-9]+)?", "double")


def _parse_label(field: Column) -> Column:
    return when(field != "", field)


def points_format(measurements: Sequence[str]) -> LineFormat:
    """Return a headerless CSV format for labeled points with any number of coordinates."""
    coordinates = [
        Field(name, _parse_measurement, "bad_number") for name in measurements
    ]
    return LineFormat(",", (*coordinates, Field("species", _parse_label)))


_USER_ID_FIELD = Field("user_id", _parse_id, "bad_id")
_MOVIE_ID_FIELD = Field("movie_id", _parse_id, "bad_id")
_RATED_AT_FIELD = Field("rated_at", _parse_id)

DAT_USERS = LineFormat(
    "::",
    (
        _USER_ID_FIELD,
        Field("gender", _parse_raw),
        Field("age", _code),
        Field("occupation", _code),
        Field("zip_code", _parse_raw),
    ),
)
DAT_MOVIES = LineFormat(
    "::", (_MOVIE_ID_FIELD, Field("title", _parse_raw), Field("genres", _parse_raw))
)
DAT_RATINGS = LineFormat(
    "::",
    (
        _USER_ID_FIELD,
        _MOVIE_ID_FIELD,
        Field("rating", _parse_whole_stars, "bad_rating"),
        _RATED_AT_FIELD,
    ),
)
CSV_RATINGS = LineFormat(
    ",",
    (
        _USER_ID_FIELD,
        _MOVIE_ID_FIELD,
        Field("rating", _parse_half_stars, "bad_rating"),
        _RATED_AT_FIELD,
    ),
    has_header=True,
)
CSV_PAIRS = LineFormat(",", (_USER_ID_FIELD, _MOVIE_ID_FIELD), has_header=True)
CSV_POINTS = points_format(MEASUREMENTS)
