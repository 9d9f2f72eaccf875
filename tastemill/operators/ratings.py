"""Validation, deduplication and train/test splitting of ratings.

A ratings DataFrame has the columns `user_id`, `movie_id`, `rating` and `rated_at`.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, stack, struct, when, xxhash64

from tastemill.plans.ordering import with_group_position, with_row_index
from tastemill.plans.scratch import materialize
from tastemill.plans.skew import join_lookups, repartition_by_size

RATING_KEY = ["user_id", "movie_id"]


@dataclass(frozen=True)
class RatingScale:
    """The inclusive range of valid ratings."""

    lowest: float
    highest: float

    def admits(self, rating_col: str = "rating") -> Column:
        """Return whether a rating is in range; false for NaN and null for null."""
        return col(rating_col).between(self.lowest, self.highest)


WHOLE_STAR_SCALE = RatingScale(1, 5)
HALF_STAR_SCALE = RatingScale(0.5, 5.0)


def filter_valid_ratings(ratings: DataFrame, scale: RatingScale) -> DataFrame:
    """Return the rows whose rating is within `scale`, without deduplicating."""
    return ratings.filter(scale.admits())


def get_latest_ratings(ratings: DataFrame, scale: RatingScale) -> DataFrame:
    """Return the latest valid rating per user and movie. Null dates count as oldest, and ties
    are broken by the highest rating."""
    latest = F.max(struct("rated_at", "rating")).alias("latest")
    deduplicated = (
        repartition_by_size(filter_valid_ratings(ratings, scale), *RATING_KEY)
        .groupBy(*RATING_KEY)
        .agg(latest)
    )
    return deduplicated.select(*RATING_KEY, "latest.rating", "latest.rated_at")


def get_rated_pairs(ratings: DataFrame) -> DataFrame:
    """Return the distinct (user, movie) pairs, regardless of rating value."""
    return ratings.select(*RATING_KEY).distinct()


def explode_by_entity(ratings: DataFrame, *columns: str) -> DataFrame:
    """Emit each row twice, with `entity` set to 'user' and 'movie' and the matching `entity_id`.

    This lets a single aggregation compute both per-user and per-movie results.
    """
    entities = stack(lit(2), lit("user"), col("user_id"), lit("movie"), col("movie_id"))
    return ratings.select(entities.alias("entity", "entity_id"), *columns)


def assign_dense_ids(ratings: DataFrame) -> DataFrame:
    """Assign a zero-based `dense_index` in id order, separately for users and movies."""

    def index_entity(entity: str) -> DataFrame:
        ids = ratings.select(col(f"{entity}_id").alias("entity_id")).distinct()
        indexed = with_row_index(ids, ["entity_id"], "dense_index")
        return indexed.select(lit(entity).alias("entity"), "*")

    return index_entity("user").unionByName(index_entity("movie"))


@dataclass(frozen=True)
class Holdout:
    """A train/test split of ratings, defined by the (user, movie) pairs to predict."""

    train: DataFrame
    test: DataFrame
    pairs: DataFrame

    @classmethod
    def split(
        cls, ratings: DataFrame, pairs: DataFrame, scale: RatingScale = HALF_STAR_SCALE
    ) -> "Holdout":
        """Split the latest valid ratings: those in `pairs` go to `test`, the rest to `train`."""
        pairs = materialize(get_rated_pairs(pairs))
        flagged = materialize(
            get_latest_ratings(ratings, scale)
            .join(pairs.withColumn("held_out", lit(True)), RATING_KEY, "left")
            .drop("rated_at")
        )
        is_held_out = col("held_out").isNotNull()
        train, test = (
            flagged.filter(condition).drop("held_out")
            for condition in (~is_held_out, is_held_out)
        )
        return cls(train, test, pairs)

    def coverage(self) -> DataFrame:
        """Label each test rating with `coverage`: whether its user and movie appear in `train`."""
        train_ids = {
            k: self.train.selectExpr(k, f"true AS knows_{k}").distinct()
            for k in RATING_KEY
        }
        flagged = join_lookups(self.test, **train_ids)
        has_user = col("knows_user_id")
        has_movie = col("knows_movie_id")
        coverage = (
            when(has_user & has_movie, "warm")
            .when(has_movie, "cold_user")
            .when(has_user, "cold_movie")
        )
        return flagged.select(
            *RATING_KEY, "rating", coverage.otherwise("cold_both").alias("coverage")
        )


def draw_holdout_pairs(ratings: DataFrame, one_in: int = 5, seed: int = 0) -> DataFrame:
    """Sample exactly n // `one_in` of each user's n movies, numbered by `draw_no` in movie order.

    Sampling orders movies by a hash, so it does not depend on row order or partitioning.
    """
    hash_order = [xxhash64(lit(seed), *RATING_KEY), "movie_id"]
    pairs = materialize(get_rated_pairs(ratings))
    ranked = with_group_position(pairs, ["user_id"], hash_order, "ticket", "n_movies")
    sampled = materialize(ranked.filter(col("ticket") * one_in <= col("n_movies")))
    numbered = with_group_position(
        sampled, ["user_id"], ["movie_id"], "draw_no", "n_drawn"
    )
    return numbered.select(
        "user_id", col("draw_no").cast("int"), "movie_id", "n_movies"
    )
