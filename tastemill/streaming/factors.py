"""Incremental factor model updates between full training runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tastemill.jobs.upkeep import RatingStore
from tastemill.operators.prediction.factors import FactorModel, FactorSettings
from tastemill.operators.ratings import RATING_KEY
from tastemill.plans.scratch import materialize
from tastemill.sources.incremental import IncrementalTable
from tastemill.streaming.job import StreamJob

_VECTOR_KEY = ["entity", "entity_id"]

# The first column of each table is its lookup key.
_VECTORS_SCHEMA = (
    "entity_id bigint, entity string, n_ratings bigint, vector array<double>"
)
_BY_MOVIE_SCHEMA = "movie_id bigint, user_id bigint, rating int"


class FactorRefresh(StreamJob):
    """Incrementally updates a factor model from the rating feed.

    A new store is initialized by training on `history`. Each batch then upserts the current ratings
    and runs one least-squares step for the affected users, followed by the affected movies. A user
    or movie with no usable ratings left has its vector removed.

    Ratings are stored both by user and by movie, so a batch looks up only the ratings of affected
    entities and the counterpart vectors that those ratings reference.
    """

    def __init__(
        self,
        spark: SparkSession,
        store_path: str,
        history: DataFrame,
        settings: FactorSettings = FactorSettings(),
    ) -> None:
        super().__init__(spark, store_path)
        self._settings = settings
        self.standing = RatingStore(spark, f"{self.store}/ratings")
        self.standing.initialize(history)
        self._vectors = self.table("vectors", _VECTORS_SCHEMA, *_VECTOR_KEY)
        if not self._vectors.next_batch():
            self._vectors.write(
                0, FactorModel.train(self.standing.ratings(), settings).vectors
            )
        self._by_movie = self.table("by_movie", _BY_MOVIE_SCHEMA, *RATING_KEY)
        if not self._by_movie.next_batch():
            next_batch_id = self._vectors.next_batch()
            self._by_movie.write(
                next_batch_id - 1, self.standing.table.read(before=next_batch_id)
            )

    def commit(self, batch_df: DataFrame, batch_id: int) -> None:
        # Batch 0 of every table is reserved for the initial load from history.
        table_batch_id = batch_id + 1
        self.standing.merge(batch_df, table_batch_id)
        changes = self.standing.table.read_batch(table_batch_id)
        self._by_movie.write(table_batch_id, changes)

        user_ratings = _select_ratings_by_ids(
            self.standing.table, changes.select("user_id")
        )
        user_vectors = self._refit(
            "user", user_ratings, self._stored_vectors("movie", user_ratings)
        )
        movie_ratings = _select_ratings_by_ids(
            self._by_movie, changes.select("movie_id")
        )
        unchanged_vectors = self._stored_vectors("user", movie_ratings).join(
            user_vectors, _VECTOR_KEY, "left_anti"
        )
        movie_vectors = self._refit(
            "movie", movie_ratings, unchanged_vectors.unionByName(user_vectors)
        )
        self._vectors.write(table_batch_id, user_vectors.unionByName(movie_vectors))

    def _stored_vectors(self, entity: str, ratings: DataFrame) -> DataFrame:
        return self._vectors.lookup(
            ratings.select(lit(entity), f"{entity}_id").toDF(*_VECTOR_KEY)
        )

    def _refit(
        self, entity: str, ratings: DataFrame, fixed_vectors: DataFrame
    ) -> DataFrame:
        """Return new vectors for the users or movies in `ratings`, null if they cannot be fitted."""
        key = f"{entity}_id"
        model = FactorModel(
            materialize(fixed_vectors.filter("vector IS NOT NULL")), self._settings
        )
        fitted = model.refit(entity, ratings.filter("rating IS NOT NULL"))
        vectors = ratings.select(key).distinct().join(fitted, key, "left")
        entity_vectors = vectors.withColumnRenamed(key, "entity_id").withColumn(
            "entity", lit(entity)
        )
        return materialize(entity_vectors)

    def model(self) -> FactorModel:
        """Return the current model."""
        return FactorModel(self.result(), self._settings)

    def result(self) -> DataFrame:
        fitted = self._vectors.read().filter("vector IS NOT NULL")
        return fitted.select(*_VECTOR_KEY, "n_ratings", "vector")


def _select_ratings_by_ids(ratings: IncrementalTable, ids: DataFrame) -> DataFrame:
    """Materialize all ratings for the given users or movies, including retracted ratings."""
    return materialize(ratings.lookup(ids).select(*RATING_KEY, "rating"))
