"""Mine frequent itemsets and long closed patterns from `::`-delimited users and ratings files."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, desc, max_by, when

from tastemill.jobs.screening import Screening
from tastemill.operators.itemsets.baskets import (
    RelativeSupport,
    count_baskets,
    make_baskets,
)
from tastemill.operators.itemsets.mining import mine_frequent_itemsets
from tastemill.operators.itemsets.patterns import mine_long_closed_patterns
from tastemill.operators.itemsets.report import write_report
from tastemill.operators.means import with_gender
from tastemill.operators.ratings import RATING_KEY
from tastemill.plans.scratch import materialize
from tastemill.sources.delimited import (
    DAT_LENIENT_RATINGS,
    USER_LISTINGS,
    ScreenedLines,
)
from tastemill.sources.lines import OK
from tastemill.sources.sinks import validate_output_paths, write_text


@dataclass(frozen=True)
class BasketConfig:
    """The gender filter and the basket and item id columns for one mining case."""

    gender: str
    basket: str
    item: str

    def rows(self, viewers: DataFrame, ratings: DataFrame) -> DataFrame:
        """Return the ratings by users of the configured gender, regardless of rating value."""
        return with_gender(ratings, viewers, [self.gender])

    def baskets(self, viewers: DataFrame, ratings: DataFrame) -> DataFrame:
        """Build the baskets for this case."""
        return make_baskets(self.rows(viewers, ratings), self.basket, self.item)


CASES = {
    1: BasketConfig("M", basket="user_id", item="movie_id"),
    2: BasketConfig("F", basket="movie_id", item="user_id"),
}


@dataclass(frozen=True)
class ItemsetResult:
    """The frequent itemsets (`items`, `support`) and the input validation report (`screening`)."""

    itemsets: DataFrame
    screening: Screening


def frequent_sets(
    spark: SparkSession,
    case: int,
    users: str,
    ratings: str,
    support: int | RelativeSupport,
    output: str,
    single_file: bool = False,
    strict: bool = False,
) -> ItemsetResult:
    """Mine frequent itemsets and write a report with one line per itemset size.

    Case 1 finds movies that many male users have all rated; case 2 finds female users who have
    rated many of the same movies. Invalid lines and ratings by unknown users are written to
    `<output>.quarantine`; with `strict`, they fail the job before `output` is modified.
    """
    if case not in CASES:
        raise ValueError(f"case must be 1 or 2, not {case!r}")
    validate_output_paths(spark, [output], [users, ratings])
    user_lines = ScreenedLines.read(
        spark, users, USER_LISTINGS, ["user_id", "gender", "position"]
    )
    rating_lines = ScreenedLines.read(
        spark,
        ratings,
        DAT_LENIENT_RATINGS,
        [*RATING_KEY, "gender"],
        lambda df: _join_user_gender(df, user_lines),
    )
    validation_report = Screening.enforce(
        output, strict, users=user_lines, ratings=rating_lines
    )
    config = CASES[case]
    filtered_df = rating_lines.usable().filter(col("gender") == config.gender)
    baskets = make_baskets(filtered_df, config.basket, config.item)
    if isinstance(support, RelativeSupport):
        support = support.count(count_baskets(baskets))
    itemsets = materialize(mine_frequent_itemsets(baskets, support))
    write_report(itemsets, output, single_file)
    return ItemsetResult(itemsets, validation_report)


def mine_long_movie_patterns(
    spark: SparkSession,
    ratings: str | DataFrame,
    min_movies: int,
    min_users: int,
    output: str,
    single_file: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Return every closed itemset of at least `min_movies` movies rated by at least `min_users`
    users, and write them as `movie_ids::user_ids` lines, longest first.

    `ratings` is a DataFrame or a path to `::`-delimited files. Invalid lines in those files are
    written to `<output>.quarantine`; with `strict`, they fail the job before `output` is modified.
    """
    if isinstance(ratings, str):
        validate_output_paths(spark, [output], [ratings])
        rating_lines = ScreenedLines.read(
            spark, ratings, DAT_LENIENT_RATINGS, RATING_KEY
        )
        Screening.enforce(output, strict, ratings=rating_lines)
        ratings = rating_lines.usable()
    closed_patterns = mine_long_closed_patterns(
        make_baskets(ratings, *RATING_KEY), min_movies, min_users
    )
    patterns = materialize(
        closed_patterns.withColumnsRenamed(
            {"items": "movie_ids", "holders": "user_ids"}
        )
    )
    report_lines = patterns.withColumn("line", concat_ws("::", "movie_ids", "user_ids"))
    write_text(report_lines, output, [desc("set_size"), "movie_ids"], single_file)
    return patterns


def _join_user_gender(ratings: DataFrame, user_lines: ScreenedLines) -> DataFrame:
    """Join `gender` from each user's latest record and mark unmatched ratings as `unknown_user`."""
    latest_gender = max_by("gender", "position").alias("gender")
    genders = materialize(user_lines.usable().groupBy("user_id").agg(latest_gender))
    is_unknown_user = (col("status") == OK) & col("gender").isNull()
    status = when(is_unknown_user, "unknown_user").otherwise(col("status"))
    return ratings.join(genders, "user_id", "left").withColumn("status", status)
