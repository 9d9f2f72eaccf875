"""Streaming jobs that incrementally compute frequent movie pairs and user co-rating edges."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, when

from tastemill.functions.stats import total
from tastemill.operators.graph.structure import MIN_SHARED_MOVIES
from tastemill.operators.overlap import (
    SET_PAIR,
    merge_pair_totals,
    to_set_rows,
    co_occurrences,
    find_overlapping_pairs,
    aggregate_pair_totals,
    compute_set_sizes,
    find_shared_elements,
    with_set_sizes,
)
from tastemill.operators.ratings import RATING_KEY
from tastemill.plans.limits import BASKET_ITEMS
from tastemill.plans.ordering import top_k
from tastemill.plans.scratch import materialize, materialize_with_count
from tastemill.plans.skew import fan_out_join
from tastemill.streaming.job import StreamJob

_PAIR_SCHEMA = "user_id bigint, movie_id bigint"


class FrequentPairs(StreamJob):
    """Track movie pairs co-rated by at least `min_support` users, ignoring retractions.

    Each batch counts only the pairs involving its new movies. Pair counts grow quadratically with
    basket size, so long baskets are excluded from the running counts and queried only for pairs
    the batch may have changed. After each batch, `supports` holds every frequent pair's total
    support.
    """

    def __init__(self, spark: SparkSession, store: str, min_support: int = 5) -> None:
        super().__init__(spark, store)
        self._min_support = min_support
        self._baskets = self.table("baskets", _PAIR_SCHEMA)
        self._long_baskets = self.table("long_baskets", "user_id bigint")
        self._counts = self.table(
            "counts", "a bigint, b bigint, n_common bigint", *SET_PAIR
        )
        schema = "movie_a bigint, movie_b bigint, support bigint"
        self.supports = self.table("supports", schema, "movie_a", "movie_b")

    def prepare(self, stream: DataFrame) -> DataFrame:
        ratings = stream.filter((col("kind") == "rate") & col("user_id").isNotNull())
        return ratings.select(*RATING_KEY).dropDuplicates()

    def commit(self, batch_df: DataFrame, batch_id: int) -> None:
        self._baskets.write(batch_id, batch_df)
        new_items = batch_df.join(
            self._long_baskets.read(before=batch_id), "user_id", "left_anti"
        )
        prior_items = self._baskets.lookup(
            new_items.select("user_id").distinct(), before=batch_id
        )
        baskets = new_items.withColumn("is_new", lit(True))
        baskets = materialize(
            baskets.unionByName(prior_items.withColumn("is_new", lit(False)))
        )
        sizes = baskets.groupBy("user_id").count()
        self._long_baskets.write(
            batch_id, sizes.filter(col("count") > BASKET_ITEMS.of(batch_df))
        )

        # When a basket first exceeds the size limit, subtract the pairs it previously contributed.
        newly_long = self._long_baskets.read_batch(batch_id).withColumn(
            "leaves", lit(True)
        )
        flagged = baskets.join(newly_long, "user_id", "left").fillna({"leaves": False})
        set_rows = flagged.filter("NOT (leaves AND is_new)").withColumnsRenamed(
            {"movie_id": "set_id", "user_id": "element"}
        )
        count_deltas = (
            co_occurrences(set_rows, join=fan_out_join)
            .filter("leaves_a OR is_new_a OR is_new_b")
            .groupBy(*SET_PAIR)
            .agg(F.sum(when(col("leaves_a"), -1).otherwise(1)).alias("n_common"))
        )
        self._counts.combine(batch_id, count_deltas)
        frequent = self._changed_supports(batch_id).filter(
            col("n_common") >= self._min_support
        )
        self.supports.write(batch_id, frequent.toDF("movie_a", "movie_b", "support"))

    def _changed_supports(self, batch_id: int) -> DataFrame:
        """Return the total support of each potentially frequent pair affected by the batch."""
        short_counts = self._counts.read_batch(batch_id)
        long_users = self._long_baskets.read()
        if long_users.isEmpty():
            return short_counts
        set_rows = materialize(
            to_set_rows(self._baskets.lookup(long_users), "movie_id", "user_id")
        )
        new_items = self._baskets.read_batch(batch_id).join(
            long_users, "user_id", "left_semi"
        )
        movies, n_movies = materialize_with_count(
            new_items.selectExpr("movie_id AS set_id").distinct()
        )
        candidates = short_counts.select(*SET_PAIR)
        if n_movies:
            # A movie added to a long basket pairs with every other movie in it. Such a pair is a
            # candidate if it also occurs in a short basket or is frequent in long baskets alone.
            known_pairs = [
                self._counts.read().join(movies.toDF(key), key) for key in SET_PAIR
            ]
            for pairs in (
                *known_pairs,
                find_overlapping_pairs(set_rows, self._min_support, focus=movies),
            ):
                candidates = candidates.union(pairs.select(*SET_PAIR))
            candidates = materialize(candidates.distinct())
            short_counts = self._counts.lookup(candidates)
        sized_pairs = with_set_sizes(
            candidates, materialize(compute_set_sizes(set_rows))
        )
        return merge_pair_totals(
            short_counts,
            aggregate_pair_totals(find_shared_elements(sized_pairs, set_rows)),
        )

    def result(self) -> DataFrame:
        return self.supports.read()


class CoRatingEdges(StreamJob):
    """Append each co-rating edge once, in the batch where its two users first have `min_shared`
    movies in common.

    A user pair is a candidate only if it shares a movie that one of them just rated, and its edge
    is new if the prior overlap was below the threshold. Batches therefore never read existing
    edges; they look up ratings in two copies, one keyed by user and one by movie. Stored rater
    counts allow probing for neighbors through a user's least-rated movies, so a new rating of a
    popular movie does not fan out to all of its raters.
    """

    def __init__(
        self, spark: SparkSession, store: str, min_shared: int = MIN_SHARED_MOVIES
    ) -> None:
        super().__init__(spark, store)
        self._min_shared = min_shared
        self._by_user = self.table("by_user", _PAIR_SCHEMA)
        self._by_movie = self.table("by_movie", "movie_id bigint, user_id bigint")
        self._audiences = self.table(
            "audiences", "movie_id bigint, n_raters bigint", "movie_id"
        )
        self.edges = self.log("edges", "src bigint, dst bigint")

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select(*RATING_KEY).dropDuplicates()

    def commit(self, batch_df: DataFrame, batch_id: int) -> None:
        self._by_user.write(batch_id, batch_df)
        self._by_movie.write(batch_id, batch_df)
        # If the store has no rater counts yet, backfill them once from all ratings.
        uncounted_ratings = (
            batch_df if self._audiences.next_batch() else self._by_movie.read()
        )
        count_deltas = uncounted_ratings.groupBy("movie_id").agg(
            count("*").alias("n_raters")
        )
        self._audiences.combine(batch_id, count_deltas)
        prior_ratings = (
            self._earlier_ratings(batch_df, batch_id) if batch_id else batch_df.limit(0)
        )
        ratings = prior_ratings.withColumn("old", lit(1)).unionByName(
            batch_df.withColumn("old", lit(0))
        )

        def build_prior_overlap_terms(a: Column, b: Column) -> dict[str, Column]:
            return {"n_before": a * b}

        set_rows = materialize(to_set_rows(ratings, "user_id", "movie_id", "old"))
        pairs = find_overlapping_pairs(
            set_rows,
            self._min_shared,
            build_prior_overlap_terms,
            set_rows.filter("value = 0"),
        )
        new_edges = pairs.filter(col("n_before") < self._min_shared)
        self.edges.write(
            batch_id, new_edges.withColumnsRenamed({"a": "src", "b": "dst"})
        )

    def result(self) -> DataFrame:
        return self.edges.read()

    def _earlier_ratings(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Return prior ratings: all for batch users, only shared movies for candidate neighbors."""
        users = materialize(batch_df.select("user_id").distinct())
        prior_ratings = materialize(self._by_user.lookup(users, batch_id))
        ratings = prior_ratings.withColumn("is_new", lit(False)).union(
            batch_df.select(*RATING_KEY, lit(True))
        )
        movies = materialize(self._audiences.lookup(ratings))
        probes = _select_probe_movies(
            materialize(ratings.join(movies, "movie_id")), self._min_shared
        )
        raters = self._by_movie.lookup(probes, batch_id).select("user_id").distinct()
        neighbor_ratings = self._by_user.lookup(
            raters.join(users, "user_id", "left_anti"), batch_id
        )
        return prior_ratings.unionByName(
            neighbor_ratings.join(movies, "movie_id", "left_semi")
        )


def _select_probe_movies(ratings: DataFrame, min_shared: int) -> DataFrame:
    """Select movies for each user such that every new neighbor must have rated at least one.

    Two sets qualify: the user's new movies, and all their movies except the `min_shared` - 1 most
    popular. For each user, choose the set with fewer raters.
    """
    most_popular = top_k(
        ratings, ["user_id"], [desc("n_raters"), "movie_id"], min_shared - 1, "rank"
    )
    ranked = ratings.join(most_popular.select(*RATING_KEY, "rank"), RATING_KEY, "left")
    is_new = col("is_new")
    is_rare = col("rank").isNull()
    n_new, n_rare = (
        total(when(condition, col("n_raters"))) for condition in (is_new, is_rare)
    )
    strategies = ranked.groupBy("user_id").agg((n_new <= n_rare).alias("by_new"))
    return ranked.join(strategies, "user_id").filter(
        when(col("by_new"), is_new).otherwise(is_rare)
    )
