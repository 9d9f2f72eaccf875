"""Walk-forward backtesting by year, so that no future data leaks into a prediction.

All years are predicted in a single query plan. Each year gets its own copies of the users and
movies under new, order-preserving ids, so years share no user or movie and cannot affect each other.
A rating is stored and shuffled once, with the range of years it is valid for, and replicated on read.
"""

import functools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    lag,
    lead,
    lit,
    struct,
    zeroifnull,
)

from tastemill.functions.dates import utc_day
from tastemill.functions.stats import rmse
from tastemill.operators.means import NEUTRAL_RATING, build_mean_lookup
from tastemill.operators.prediction.collaborative import (
    NEIGHBORHOOD_SIZE,
    predict_user_based,
)
from tastemill.operators.prediction.neighborhoods import Audience
from tastemill.operators.ratings import (
    HALF_STAR_SCALE,
    RATING_KEY,
    filter_valid_ratings,
)
from tastemill.plans.ordering import with_row_index
from tastemill.plans.scratch import materialize
from tastemill.plans.skew import join_lookups

# The last second of the year 2099.
_MAX_TIMESTAMP = 4_102_444_799

_YEARS = range(1970, 2100)


def has_valid_timestamp() -> Column:
    """Return whether `rated_at` falls in the years 1970 to 2099, or null if it is missing."""
    return col("rated_at").between(0, _MAX_TIMESTAMP)


def backtest_by_year(ratings: DataFrame, k: int = NEIGHBORHOOD_SIZE) -> DataFrame:
    """Return one row per user-movie pair, for the first `test_year` (UTC) in which it has a valid,
    timestamped rating, with that year's latest `rating`.

    The neighbor-based `prediction`, its `source` and the movie-mean `baseline` are computed from
    the `n_train` training ratings: each pair's latest rating from earlier years.
    """
    versions = _with_dense_ids(
        _build_rating_versions(
            filter_valid_ratings(ratings, HALF_STAR_SCALE).filter(has_valid_timestamp())
        )
    )
    first_versions = versions.filter("is_first").drop("is_first")
    years = sorted(first_versions.agg(collect_set("year")).first()[0])
    replicate = functools.partial(_replicate_by_year, years)
    year = col("year")
    last_year = lit(max(years, default=_YEARS.start))
    validity_cols = [
        (year + 1).alias("since"),
        coalesce("until", last_year).alias("until"),
    ]
    train_versions = versions.filter(year < last_year).select(
        *RATING_KEY, "rating", *validity_cols
    )
    test_versions = first_versions.withColumns({"since": year, "until": year})
    audience = Audience(
        train_versions, test_versions.select(*RATING_KEY, "since", "until"), replicate
    )

    train = replicate(train_versions).drop("copy")
    test = replicate(test_versions).drop("copy").withColumnRenamed("year", "test_year")
    predictions = predict_user_based(
        train, test.select(*RATING_KEY), k, audience=audience
    )
    test_predictions = test.join(predictions, RATING_KEY)
    train_counts = broadcast(
        replicate(train_versions).groupBy(col("copy").alias("test_year")).count()
    )
    with_baseline = join_lookups(
        materialize(test_predictions),
        movie_id=build_mean_lookup(train, "movie_id", "mean"),
    )
    return with_baseline.join(train_counts, "test_year", "left").select(
        "test_year",
        *[col(f"real_{key}").alias(key) for key in RATING_KEY],
        "rating",
        "prediction",
        "source",
        coalesce("mean", lit(NEUTRAL_RATING)).alias("baseline"),
        zeroifnull("count").alias("n_train"),
    )


def compute_yearly_errors(predictions: DataFrame) -> DataFrame:
    """Compute `n_pairs` and the prediction and baseline RMSE per `test_year` and `source`."""
    return predictions.groupBy("test_year", "source", "n_train").agg(
        count("*").alias("n_pairs"),
        rmse(col("prediction") - col("rating")).alias("rmse"),
        rmse(col("baseline") - col("rating")).alias("baseline_rmse"),
    )


def _build_rating_versions(ratings: DataFrame) -> DataFrame:
    """Materialize each pair's latest rating per `year`. `is_first` flags the earliest version, and
    `until` is the year of the next version, or null if there is none."""
    latest_rating = F.max(struct("rated_at", "rating"))["rating"].alias("rating")
    by_year = ratings.groupBy(
        *RATING_KEY, F.year(utc_day(col("rated_at"))).alias("year")
    ).agg(latest_rating)
    pair_window = Window.partitionBy(*RATING_KEY).orderBy("year")
    is_first = lag("year").over(pair_window).isNull()
    until = lead("year").over(pair_window)
    return materialize(by_year.withColumns({"is_first": is_first, "until": until}))


def _with_dense_ids(rows: DataFrame) -> DataFrame:
    """Materialize `rows` with consecutive, order-preserving ids that leave room to encode the year."""
    reindexed = rows
    for key in RATING_KEY:
        id_mapping = with_row_index(rows.select(key).distinct(), [key], "index")
        renames = {key: f"real_{key}", "index": key}
        reindexed = reindexed.join(id_mapping, key).withColumnsRenamed(renames)
    return materialize(reindexed)


def _replicate_by_year(years: list[int], rows: DataFrame) -> DataFrame:
    """Explode each row into one `copy` per year in `years` from `since` to `until`, with per-year ids."""
    exploded = rows.withColumn("copy", explode(lit(years).cast("array<int>")))
    yearly_ids = {
        key: col(key) * len(_YEARS) + (col("copy") - _YEARS.start) for key in RATING_KEY
    }
    return (
        exploded.filter("copy BETWEEN since AND until")
        .withColumns(yearly_ids)
        .drop("since", "until")
    )
