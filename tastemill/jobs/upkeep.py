"""Tables that are updated incrementally from the rating feed."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    max_by,
    timestamp_micros,
    timestamp_seconds,
    unix_date,
    unix_micros,
    when,
)

from tastemill.functions.dates import SECONDS_PER_DAY, received_day
from tastemill.operators.feed import (
    change_precedence,
    deduplicate_rate_events,
    get_rating_changes,
)
from tastemill.operators.means import mean_from_totals, compute_rating_totals
from tastemill.operators.ratings import (
    RATING_KEY,
    WHOLE_STAR_SCALE,
    get_latest_ratings,
    filter_valid_ratings,
)
from tastemill.sources.incremental import IncrementalTable


class RatingStore:
    """The current rating for each user and movie.

    A deleted rating is kept as a tombstone (a row with a null rating), so that an older event that
    arrives late cannot restore it. The result is independent of event order and batch boundaries.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = "user_id bigint, movie_id bigint, rating int, rated_at bigint, event_id bigint"
        self.table = IncrementalTable(spark, path, schema, RATING_KEY)

    def initialize(self, ratings: DataFrame) -> None:
        """Load the latest valid `ratings`, unless the store already contains data."""
        latest = get_latest_ratings(ratings, WHOLE_STAR_SCALE)
        self.table.write(0, latest.withColumn("event_id", lit(None)))

    def merge(self, feed: DataFrame, batch_id: int | None = None) -> None:
        """Apply feed events as inserts, updates and deletes. Replaying events is idempotent."""
        value_columns = ("rating", "rated_at", "event_id")
        aggregations = {
            name: max_by(name, change_precedence()) for name in value_columns
        }
        batch_id = self.table.next_batch() if batch_id is None else batch_id
        self.table.combine(batch_id, get_rating_changes(feed), **aggregations)

    def merge_in_batches(self, feed: DataFrame, n_batches: int) -> None:
        """Merge a backlog in equal intervals of arrival time, committing each batch separately."""
        arrival_micros = unix_micros("received_at")
        first, last = feed.agg(F.min(arrival_micros), F.max(arrival_micros)).first()
        if first is None:
            return
        interval = (last - first) // n_batches + 1
        for start in range(first, last + 1, interval):
            bounds = (
                timestamp_micros(lit(micros))
                for micros in (start, start + interval - 1)
            )
            self.merge(feed.filter(col("received_at").between(*bounds)))

    def ratings(self) -> DataFrame:
        """Return the current ratings with their `origin`: 'stored' or 'feed'."""
        origin = when(col("event_id").isNull(), "stored").otherwise("feed")
        current = self.table.read().filter(col("rating").isNotNull())
        return current.select(*RATING_KEY, "rating", "rated_at", origin.alias("origin"))


class MovieMeanStore:
    """Each movie's mean rating, updated incrementally from the feed, once per arrival date."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = "movie_id bigint, n_ratings bigint, rating_sum bigint, last_day date"
        self._totals = IncrementalTable(spark, f"{path}/totals", schema, ["movie_id"])
        self._days = IncrementalTable(spark, f"{path}/days", "day date")

    def initialize(self, ratings: DataFrame) -> None:
        """Load the totals of all valid `ratings`, unless the store already contains data."""
        totals = compute_rating_totals(
            filter_valid_ratings(ratings, WHOLE_STAR_SCALE), "movie_id"
        )
        self._totals.write(0, totals.withColumn("last_day", lit(None)))

    def refresh(self, feed: DataFrame, through: datetime.date) -> None:
        """Apply the unprocessed days of `feed`, up to and including `through`.

        Each day is applied only once, so all events up to `through` must already have arrived.

        The days are recorded first and their totals are then written under the same batch ID, so
        the next run completes one that was interrupted in between, and no day is counted twice.
        """
        if self._days.next_batch() > self._totals.next_batch():
            self._apply(feed, self._days.next_batch() - 1)
        days = (
            feed.select(received_day().alias("day"))
            .filter(col("day") <= through)
            .distinct()
        )
        batch_id = self._totals.next_batch()
        self._days.write(batch_id, days.join(self._days.read(), "day", "left_anti"))
        self._apply(feed, batch_id)

    def _apply(self, feed: DataFrame, batch_id: int) -> None:
        days = self._days.read_batch(batch_id)
        # A literal lower bound is pushed down to the scan, which then skips earlier days' files.
        min_day = days.agg(F.min(unix_date("day"))).first()[0]
        lower_bound = timestamp_seconds(lit(min_day).cast("long") * SECONDS_PER_DAY)
        recent = feed.filter(col("received_at") >= lower_bound).withColumn(
            "day", received_day()
        )
        totals = (
            deduplicate_rate_events(recent.join(days, "day", "left_semi"))
            .groupBy("movie_id")
            .agg(
                count("*").alias("n_ratings"),
                F.sum("rating").alias("rating_sum"),
                F.max("day").alias("last_day"),
            )
        )
        self._totals.combine(batch_id, totals, last_day=F.max("last_day"))

    def means(self) -> DataFrame:
        """Return each movie's `n_ratings`, `avg_rating` and `last_day` applied from the feed."""
        return self._totals.read().select(
            "movie_id", "n_ratings", mean_from_totals(), "last_day"
        )
