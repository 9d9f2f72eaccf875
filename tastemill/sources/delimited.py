"""Parsing of the `::`-delimited and CSV inputs of the itemset, prediction and graph jobs.

Every line is assigned a status. A job validates only the fields it uses, so a line with an
unparseable rating is still accepted by jobs that do not need the rating value.
"""

import dataclasses
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, struct, when

from tastemill.functions.text import parse_as
from tastemill.plans.scratch import materialize_with_metrics
from tastemill.sources.lines import (
    CSV_RATINGS,
    DAT_USERS,
    OK,
    Field,
    LineFormat,
    read_lines,
)

# CSV headers, as mappings from column name to header name in file order.
RATINGS_HEADER = {
    "user_id": "userId",
    "movie_id": "movieId",
    "rating": "rating",
    "rated_at": "timestamp",
}
PAIRS_HEADER = {"user_id": "userId", "movie_id": "movieId"}
PREDICTIONS_HEADER = {
    "user_id": "UserId",
    "movie_id": "MovieId",
    "prediction": "Pred_rating",
}
BACKTEST_HEADER = {"test_year": "Year", **PREDICTIONS_HEADER, "rating": "Rating"}

STATUSES = (
    OK,
    "blank",
    "field_count",
    "bad_id",
    "bad_rating",
    "bad_time",
    "unknown_user",
)


def _parse_integer(field: Column) -> Column:
    return parse_as(field, "-?[0-9]+", "bigint")


_ID_FIELDS = (
    Field("user_id", _parse_integer, "bad_id"),
    Field("movie_id", _parse_integer, "bad_id"),
)
_HALF_STAR_FIELD = CSV_RATINGS.fields[2]
_OPTIONAL_RATING_FIELD = dataclasses.replace(_HALF_STAR_FIELD, reject_as=None)
_RATED_AT_FIELD = Field("rated_at", _parse_integer)

USER_LISTINGS = LineFormat("::", (_ID_FIELDS[0], *DAT_USERS.fields[1:]))
DAT_LENIENT_RATINGS = LineFormat(
    "::", (*_ID_FIELDS, _OPTIONAL_RATING_FIELD, _RATED_AT_FIELD)
)
CSV_LENIENT_RATINGS = LineFormat(
    ",", (*_ID_FIELDS, _OPTIONAL_RATING_FIELD, _RATED_AT_FIELD), has_header=True
)
CSV_HALF_STARS = LineFormat(
    ",", (*_ID_FIELDS, _HALF_STAR_FIELD, _RATED_AT_FIELD), has_header=True
)
CSV_TEST_PAIRS = LineFormat(",", _ID_FIELDS, has_header=True)


@dataclass(frozen=True)
class ScreenedLines:
    """Validated input lines. `rows` is materialized with `file_name`, `status` and either typed
    fields or the raw `line` if rejected. `counts` holds the row count of each status present.
    """

    rows: DataFrame
    counts: dict[str, int]

    @classmethod
    def read(
        cls,
        spark: SparkSession,
        path: str,
        line_format: LineFormat,
        columns: list[str],
        validate: Callable[[DataFrame], DataFrame] | None = None,
    ) -> "ScreenedLines":
        """Parse the files at `path` once and keep `columns`. `validate` may add columns and reject
        more lines. If the format has a header, each file's first line is always dropped.
        """
        parsed = dataclasses.replace(line_format, has_header=False).parse(
            read_lines(spark, path)
        )
        status_metrics = {
            status: count_if(col("status") == status) for status in STATUSES
        }
        rows, counts = materialize_with_metrics(
            (validate(parsed) if validate else parsed).select(
                "file_name",
                "status",
                when(col("status") != OK, col("line")).alias("line"),
                *columns,
                *(["position"] if line_format.has_header else []),
            ),
            **status_metrics,
        )
        if line_format.has_header:
            first_line = F.min(struct("position.serial", "status")).alias("first")
            first_lines = (
                rows.filter("position.block = 0").groupBy("file_name").agg(first_line)
            )
            headers, header_counts = materialize_with_metrics(
                first_lines.select("first.*"), **status_metrics
            )
            is_header = col("position.serial") == col("serial")
            rows = rows.join(headers.select("serial"), is_header, "left_anti").drop(
                "position"
            )
            counts = {status: n - header_counts[status] for status, n in counts.items()}
        return cls(
            rows, {status: counts[status] for status in STATUSES if counts[status]}
        )

    def usable(self) -> DataFrame:
        """Return the parsed columns of the valid lines."""
        return self.rows.filter(col("status") == OK).drop("file_name", "status", "line")
