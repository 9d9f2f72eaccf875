"""Running means and prediction error metrics over the rating feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    unix_seconds,
    when,
)

from tastemill.functions.dates import SECONDS_PER_DAY, received_day, utc_day
from tastemill.jobs.upkeep import RatingStore
from tastemill.operators.feed import deduplicate_rate_events
from tastemill.operators.means import (
    NEUTRAL_RATING,
    mean_from_totals,
    compute_mean_ratings,
    compute_rating_totals,
    with_gender,
)
from tastemill.operators.prediction.evaluation import (
    build_error_band_report,
    aggregate_error_bands,
)
from tastemill.operators.ratings import (
    RATING_KEY,
    WHOLE_STAR_SCALE,
    filter_valid_ratings,
)
from tastemill.sources.tables import SCHEMAS
from tastemill.streaming.job import StreamJob

_TOTALS_SCHEMA = "n_ratings bigint, rating_sum bigint"

# The last second of the year 2099; later rating timestamps are treated as corrupt.
_MAX_EPOCH_SECONDS = 4_102_444_799


class MovieGenderMeans(StreamJob):
    """Maintains the mean of all rating events per movie and gender. Retractions are ignored."""

    def __init__(
        self, spark: SparkSession, store_path: str, viewers: DataFrame
    ) -> None:
        super().__init__(spark, store_path)
        self._viewers = viewers.filter(col("gender").isNotNull())
        schema = f"movie_id bigint, gender string, {_TOTALS_SCHEMA}"
        self._totals = self.table("totals", schema, "movie_id", "gender")

    def prepare(self, stream: DataFrame) -> DataFrame:
        return deduplicate_rate_events(stream).select(*RATING_KEY, "rating")

    def commit(self, batch_df: DataFrame, batch_id: int) -> None:
        enriched_df = with_gender(batch_df, self._viewers)
        self._totals.combine(
            batch_id, compute_rating_totals(enriched_df, "movie_id", "gender")
        )

    def result(self) -> DataFrame:
        return self._totals.read().select(
            "movie_id", "gender", "n_ratings", mean_from_totals()
        )


class CurrentMovieMeans(StreamJob):
    """Maintains the mean of each movie's current ratings, applying updates and retractions."""

    def __init__(self, spark: SparkSession, store_path: str) -> None:
        super().__init__(spark, store_path)
        self.standing = RatingStore(spark, f"{self.store}/ratings")
        schema = f"movie_id bigint, {_TOTALS_SCHEMA}, n_retracted bigint"
        self._totals = self.table("totals", schema, "movie_id")

    def commit(self, batch_df: DataFrame, batch_id: int) -> None:
        self.standing.merge(batch_df, batch_id)
        new_ratings = self.standing.table.read_batch(batch_id)
        old_ratings = self.standing.table.lookup(new_ratings, before=batch_id)

        def compute_deltas(ratings: DataFrame, sign: int) -> DataFrame:
            is_active = col("rating").isNotNull()
            return ratings.select(
                "movie_id",
                when(is_active, sign).otherwise(0).alias("n_ratings"),
                when(is_active, sign * col("rating")).otherwise(0).alias("rating_sum"),
                when(is_active, 0).otherwise(sign).alias("n_retracted"),
            )

        deltas = compute_deltas(new_ratings, 1).union(compute_deltas(old_ratings, -1))
        sums = [F.sum(name).alias(name) for name in deltas.columns[1:]]
        self._totals.combine(batch_id, deltas.groupBy("movie_id").agg(*sums))

    def result(self) -> DataFrame:
        n_active = col("n_ratings").alias("n_standing")
        return self._totals.read().select(
            "movie_id", n_active, "n_retracted", mean_from_totals()
        )


class DailyMovieRatings(StreamJob):
    """Aggregates ratings by movie and UTC event date. Late events update their original date."""

    def __init__(self, spark: SparkSession, store_path: str) -> None:
        super().__init__(spark, store_path)
        schema = f"rated_day date, movie_id bigint, {_TOTALS_SCHEMA}, n_late bigint"
        self._totals = self.table("totals", schema, "rated_day", "movie_id")
        self.quarantine = self.log("quarantine", SCHEMAS["rating_feed"])

    def prepare(self, stream: DataFrame) -> DataFrame:
        return deduplicate_rate_events(stream)

    def commit(self, batch_df: DataFrame, batch_id: int) -> None:
        has_valid_timestamp = coalesce(
            col("rated_at").between(0, _MAX_EPOCH_SECONDS), lit(False)
        )
        self.quarantine.write(batch_id, batch_df.filter(~has_valid_timestamp))
        is_late = unix_seconds("received_at") - col("rated_at") > SECONDS_PER_DAY
        totals = (
            batch_df.filter(has_valid_timestamp)
            .groupBy(utc_day(col("rated_at")).alias("rated_day"), "movie_id")
            .agg(
                count("*").alias("n_ratings"),
                F.sum("rating").alias("rating_sum"),
                count_if(is_late).alias("n_late"),
            )
        )
        self._totals.combine(batch_id, totals)

    def result(self) -> DataFrame:
        totals = self._totals.read()
        return totals.select(
            "rated_day", "movie_id", "n_ratings", mean_from_totals(), "n_late"
        )


class PredictionMonitor(StreamJob):
    """Tracks error bands and RMSE by arrival date for a baseline that predicts each movie's mean.

    The means are computed from `history` when the store is initialized and are never updated.
    """

    def __init__(
        self, spark: SparkSession, store_path: str, history: DataFrame
    ) -> None:
        super().__init__(spark, store_path)
        self._means = self.table(
            "means", "movie_id bigint, avg_rating double", "movie_id"
        )
        self._means.write(
            0,
            compute_mean_ratings(
                filter_valid_ratings(history, WHOLE_STAR_SCALE), "movie_id"
            ),
        )
        schema = "received_day date, band string, n_pairs bigint, squared_error double"
        self._totals = self.table("totals", schema, "received_day", "band")

    def prepare(self, stream: DataFrame) -> DataFrame:
        day = received_day().alias("received_day")
        return deduplicate_rate_events(stream).select(day, "movie_id", "rating")

    def commit(self, batch_df: DataFrame, batch_id: int) -> None:
        error = coalesce("avg_rating", lit(NEUTRAL_RATING)) - col("rating")
        event_counts = batch_df.groupBy(*batch_df.columns).count()
        errors = event_counts.join(self._means.read(), "movie_id", "left").withColumn(
            "error", error
        )
        self._totals.combine(
            batch_id, aggregate_error_bands(errors, "received_day", count="count")
        )

    def result(self) -> DataFrame:
        report = build_error_band_report(self._totals.read(), "received_day")
        return report.withColumnRenamed("n_pairs", "n_events")
