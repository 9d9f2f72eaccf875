"""Matrix factorization by alternating least squares (Zhou et al., 2008), with 64-bit ids."""

import contextlib
import itertools
from collections.abc import Iterator
from dataclasses import asdict, dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    flatten,
    inline,
    lit,
    rint,
    sqrt,
    when,
    xxhash64,
)

from tastemill.functions.vectors import dot
from tastemill.kernels.linear import (
    fit_block,
    solve_normal_equations,
    pack_block,
    solve_systems,
    sum_residuals,
)
from tastemill.operators.means import NEUTRAL_RATING, build_mean_lookup
from tastemill.operators.prediction.placement import OTHER_SIDE, assign_rating_blocks
from tastemill.operators.ratings import RATING_KEY
from tastemill.plans.limits import KEY_ROWS
from tastemill.plans.scratch import materialize
from tastemill.plans.skew import (
    HotKeys,
    join_lookups,
    get_shuffle_partitions,
    repartition_by_size,
)
from tastemill.sources.sinks import write_table

VECTORS_SCHEMA = (
    "entity string, entity_id bigint, n_ratings bigint, vector array<double>"
)
_SETTINGS_SCHEMA = "rank int, iterations int, regularization double, seed bigint"
_BLOCK_SCHEMA = (
    "block int, ids array<bigint>, counts array<bigint>, is_split array<boolean>,"
    " blocks array<array<int>>, others array<bigint>, places array<int>, ratings array<double>"
)
_FITS_SCHEMA = (
    "id bigint, n_ratings bigint, vector array<double>, blocks array<int>,"
    " squared_error double, sums array<double>"
)
_RESIDUALS_SCHEMA = (
    "id bigint, n_ratings bigint, is_split boolean, blocks array<int>, residual double"
)

# Movie vectors are initialized with a first factor of 1 and noise of this magnitude in the rest.
_INIT_NOISE = 0.01

# Trained factors are quantized to multiples of this step. Their products then sum without rounding
# error, in any order and over millions of ratings, so reruns are bit-for-bit reproducible.
_QUANTIZATION_STEP = 2.0**-16

# Number of ALS iterations per query plan before the vectors are materialized.
_ITERATIONS_PER_PLAN = 2

# Number of sweeps per query plan before the offsets are materialized.
_SWEEPS_PER_PLAN = 3

# Number of ratings whose fit time roughly equals the startup overhead of a task.
_RATINGS_PER_TASK = 50_000


@dataclass(frozen=True)
class FactorSettings:
    """ALS hyperparameters. A vector's penalty is `regularization` times its rating count."""

    rank: int = 5
    iterations: int = 10
    regularization: float = 0.01
    seed: int = 0


@dataclass(frozen=True)
class FactorModel:
    """User and movie factor vectors, held in one DataFrame with schema `VECTORS_SCHEMA`."""

    vectors: DataFrame
    settings: FactorSettings

    @classmethod
    def train(
        cls,
        ratings: "DataFrame | RatingMatrix",
        settings: FactorSettings = FactorSettings(),
    ) -> "FactorModel":
        """Train a model on a materialized table with one rating per user and movie."""
        with RatingMatrix.of(ratings) as matrix:
            return matrix.factorize(settings)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FactorModel":
        """Load a model written by `save`."""
        settings = spark.read.schema(_SETTINGS_SCHEMA).json(f"{path}/settings").first()
        vectors = spark.read.schema(VECTORS_SCHEMA).parquet(f"{path}/vectors")
        return cls(vectors, FactorSettings(**settings.asDict()))

    def save(self, path: str) -> None:
        """Write the vectors and settings to `path`, overwriting any existing model."""
        write_table(self.vectors, f"{path}/vectors")
        setting_cols = [
            lit(value).alias(name) for name, value in asdict(self.settings).items()
        ]
        settings_df = self.vectors.sparkSession.range(1, numPartitions=1).select(
            *setting_cols
        )
        settings_df.write.json(f"{path}/settings", mode="overwrite")

    def side(self, entity: str) -> DataFrame:
        """Return the 'user' or 'movie' vectors, keyed by `user_id` or `movie_id`."""
        entity_df = self.vectors.filter(col("entity") == entity)
        return entity_df.select(
            col("entity_id").alias(f"{entity}_id"), "n_ratings", "vector"
        )

    def in_columns(self, vectors: DataFrame) -> DataFrame:
        """Expand `vector` into one column per factor: `f1`, `f2` and so on."""
        factor_cols = {f"f{i + 1}": col("vector")[i] for i in range(self.settings.rank)}
        return vectors.withColumns(factor_cols).drop("vector")

    def score(self, pairs: DataFrame) -> DataFrame:
        """Add `score`, the unclamped dot product; null where the user or movie has no vector."""
        return self._scored(pairs, self.side("movie")).select(*pairs.columns, "score")

    def _scored(self, pairs: DataFrame, movies: DataFrame) -> DataFrame:
        """Join `pairs` to their vectors and add `score`, keeping any extra columns of `movies`."""
        users = self.side("user").drop("n_ratings").withColumnRenamed("vector", "user")
        movies = movies.drop("n_ratings").withColumnRenamed("vector", "movie")
        score = dot(col("user"), col("movie"), self.settings.rank)
        return join_lookups(pairs, user_id=users, movie_id=movies).withColumn(
            "score", score
        )

    def predict(self, pairs: DataFrame, train: DataFrame) -> DataFrame:
        """Return a `prediction` and its `source` for every pair. Pairs without a score fall back to
        `baseline`: the movie's training mean or, if there is none, the neutral rating.
        """
        baseline = coalesce("movie_mean", lit(NEUTRAL_RATING))
        source = (
            when(col("score").isNotNull(), "model")
            .when(col("movie_mean").isNotNull(), "movie_mean")
            .otherwise("default")
        )
        movie_means = build_mean_lookup(train, "movie_id", "movie_mean")
        return self._scored(
            pairs, self.side("movie").join(movie_means, "movie_id", "full")
        ).select(
            *RATING_KEY,
            coalesce("score", baseline).alias("prediction"),
            source.alias("source"),
            baseline.alias("baseline"),
        )

    def fold_in(self, ratings: DataFrame) -> DataFrame:
        """Fit vectors for users missing from the model, using their ratings of known movies."""
        new_user_ratings = ratings.select(*RATING_KEY, "rating").join(
            self.side("user"), "user_id", "left_anti"
        )
        return self.refit("user", materialize(new_user_ratings))

    def refit(self, entity: str, ratings: DataFrame) -> DataFrame:
        """Fit a vector for each user or movie in `ratings`, with the other side held fixed.

        Partial aggregates are far larger than a rating row, so ratings are repartitioned by id
        before aggregation, except for hot keys too large for one task. `ratings` should be cheap
        to scan.
        """
        other_side = OTHER_SIDE[entity]
        key = f"{entity}_id"
        solver = _LeastSquaresSolver(self.settings)
        fixed_vectors = self.side(other_side)
        hot_keys = HotKeys.find(fixed_vectors, f"{other_side}_id", F.max("n_ratings"))
        joined = hot_keys.join(ratings, fixed_vectors.drop("n_ratings"))
        is_hot = HotKeys.find(ratings, key).is_hot()
        non_hot_fits = solver.fit(
            entity, repartition_by_size(joined.filter(~is_hot), key)
        )
        return non_hot_fits.union(solver.fit(entity, joined.filter(is_hot)))


class RatingMatrix:
    """A materialized ratings table, reusable across training runs within a `with` block.

    Ratings are cached twice, as user blocks and as movie blocks, each sized to fit one task.
    Training never shuffles the ratings: it sends each vector once to every block that needs it.
    """

    def __init__(self, ratings: DataFrame) -> None:
        ratings = ratings.select(*RATING_KEY, col("rating").cast("double"))
        n_ratings = ratings.count()
        max_rows = KEY_ROWS.of(ratings)
        n_tasks = min(
            get_shuffle_partitions(ratings),
            n_ratings // min(_RATINGS_PER_TASK, max_rows) + 1,
        )
        n_blocks = max(n_tasks, -(-n_ratings // max_rows))
        blocked_ratings, split_sides = assign_rating_blocks(
            ratings, n_ratings, n_blocks
        )
        self._users = _RatingBlocks(
            blocked_ratings, "user", n_tasks, "user" in split_sides
        )
        self._movies = _RatingBlocks(
            blocked_ratings, "movie", n_tasks, "movie" in split_sides
        )

    @classmethod
    def of(
        cls, ratings: "DataFrame | RatingMatrix"
    ) -> contextlib.AbstractContextManager:
        """Return a context manager for a new matrix, or reuse one, leaving it cached on exit."""
        return (
            contextlib.nullcontext(ratings)
            if isinstance(ratings, cls)
            else cls(ratings)
        )

    def __enter__(self) -> "RatingMatrix":
        return self

    def __exit__(self, *_: object) -> None:
        for blocks in (self._users, self._movies):
            blocks.cached.unpersist()

    def factorize(self, settings: FactorSettings) -> FactorModel:
        """Train a model by alternately fitting the user vectors and the movie vectors."""
        return _build_model(*self._alternate(settings), settings)

    def factorize_measured(
        self, settings: FactorSettings
    ) -> tuple[FactorModel, float | None]:
        """Return the `factorize` model and its training RMSE, a by-product of the final fit."""
        users, movies = self._alternate(settings)
        rmse = sqrt(F.sum("squared_error") / F.sum("n_ratings"))
        return _build_model(users, movies, settings), movies.agg(rmse).first()[0]

    def offsets(
        self, global_mean: float, initial_offsets: DataFrame, sweeps: int
    ) -> tuple[DataFrame, DataFrame]:
        """Return materialized user and movie tables of `id` and `offset` (bias) from `global_mean`.

        Starting from the movies' `initial_offsets`, each side in turn is set to its mean residuals.
        """
        movies = self._movies.routes().join(initial_offsets, "id")
        for remaining in range(sweeps - 2, -1, -1):
            users = self._users.mean_residuals(movies, global_mean)
            movies = self._movies.mean_residuals(users, global_mean)
            if remaining % _SWEEPS_PER_PLAN == 0:
                movies = materialize(movies)
        users = materialize(
            self._users.mean_residuals(movies, global_mean).drop("blocks")
        )
        return users, movies.drop("blocks") if sweeps > 1 else initial_offsets

    def _alternate(self, settings: FactorSettings) -> tuple[DataFrame, DataFrame]:
        """Run the ALS iterations and return the final user and movie fits, materialized."""
        if min(settings.rank, settings.iterations) < 1 or settings.regularization <= 0:
            raise ValueError("rank, iterations and regularization must be positive")
        movies = self._movies.routes().withColumn("vector", _initial_vector(settings))
        for remaining in range(settings.iterations - 1, 0, -1):
            movies = self._movies.fit(self._users.fit(movies, settings), settings)
            if remaining % _ITERATIONS_PER_PLAN == 0 and not self._movies.has_split_ids:
                movies = materialize(movies.select("id", "vector", "blocks"))
        users = materialize(self._users.fit(movies, settings).drop("squared_error"))
        return users, materialize(self._movies.fit(users, settings).drop("blocks"))


def _build_model(
    users: DataFrame, movies: DataFrame, settings: FactorSettings
) -> FactorModel:
    user_vectors, movie_vectors = (
        fits.select(lit(entity).alias("entity"), "id", "n_ratings", "vector")
        for entity, fits in (("user", users), ("movie", movies))
    )
    return FactorModel(
        user_vectors.union(movie_vectors).withColumnRenamed("id", "entity_id"), settings
    )


class _RatingBlocks:
    """Ratings grouped into user or movie blocks by `assign_rating_blocks`, one row per block.

    For an id split across blocks, the normal equations are partially aggregated per block and then
    merged. The sums are exact, so the vector is the same whether or not the id is split.
    """

    def __init__(
        self, blocked_ratings: DataFrame, entity: str, n_tasks: int, has_split_ids: bool
    ) -> None:
        self._n_tasks = n_tasks
        self.has_split_ids = has_split_ids
        other_side = OTHER_SIDE[entity]
        side_ratings = blocked_ratings.select(
            col(f"{entity}_block").alias("block"),
            col(f"{entity}_id").cast("long").alias("id"),
            col(f"{entity}_split").alias("is_split"),
            col(f"{other_side}_block").alias("other_block"),
            col(f"{other_side}_id").cast("long").alias("other"),
            "rating",
        )
        by_block = self._dealt(side_ratings).groupBy("block")
        packed = by_block.applyInArrow(lambda block: pack_block(block), _BLOCK_SCHEMA)
        self.cached = self._dealt(packed).sortWithinPartitions("block").persist()

    def routes(self) -> DataFrame:
        """Return each block's `id`s, each with the other side's `blocks` that need its vector."""
        return self.cached.select(inline(arrays_zip("ids", "blocks"))).toDF(
            "id", "blocks"
        )

    def fit(self, fixed_vectors: DataFrame, settings: FactorSettings) -> DataFrame:
        """Fit this side's vectors given the other side's. Materializes if any ids are split."""
        solver_args = float(settings.regularization), _QUANTIZATION_STEP
        routed_vectors = self._dealt(
            fixed_vectors.selectExpr("explode(blocks) AS block", "id", "vector")
        )
        block = col("block")
        fits = (
            self.cached.groupBy(block)
            .cogroup(routed_vectors.groupBy(block))
            .applyInArrow(
                lambda packed, vectors: fit_block(*solver_args, packed, vectors),
                _FITS_SCHEMA,
            )
        )
        if not self.has_split_ids:
            return fits.drop("sums")

        def solve_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from solve_normal_equations(
                    *solver_args, pa.table(batch)
                ).to_batches()

        fits = materialize(fits)
        is_partial = col("vector").isNull()
        sum_exprs = [
            f"sum(sums[{i}])"
            for i in range((settings.rank + 1) * (settings.rank + 2) // 2)
        ]
        merged = (
            fits.filter(is_partial)
            .groupBy("id")
            .agg(
                F.sum("n_ratings").alias("n_ratings"),
                array_distinct(flatten(collect_list("blocks"))).alias("blocks"),
                expr(f"array({', '.join(sum_exprs)}) AS sums"),
            )
        )
        return (
            fits.filter(~is_partial)
            .union(merged.mapInArrow(solve_batches, _FITS_SCHEMA))
            .drop("sums")
        )

    def mean_residuals(self, fixed_offsets: DataFrame, global_mean: float) -> DataFrame:
        """Compute this side's `offset`s from `global_mean`, given the other side's offsets."""
        routed_offsets = self._dealt(
            fixed_offsets.selectExpr("explode(blocks) AS block", "id", "offset")
        )
        block = col("block")
        sums = (
            self.cached.groupBy(block)
            .cogroup(routed_offsets.groupBy(block))
            .applyInArrow(
                lambda packed, offsets: sum_residuals(global_mean, packed, offsets),
                _RESIDUALS_SCHEMA,
            )
        )
        if self.has_split_ids:
            sums = materialize(sums)
            sum_cols = [F.sum(name).alias(name) for name in ("n_ratings", "residual")]
            blocks = array_distinct(flatten(collect_list("blocks"))).alias("blocks")
            merged = (
                sums.filter("is_split").groupBy("id", "is_split").agg(*sum_cols, blocks)
            )
            sums = sums.filter("NOT is_split").unionByName(merged)
        return sums.selectExpr("id", "residual / n_ratings AS offset", "blocks")

    def _dealt(self, df: DataFrame) -> DataFrame:
        return df.repartitionById(self._n_tasks, "block")


class _LeastSquaresSolver:
    """Solves the regularized least-squares problem for each user or movie.

    The normal equations are additive, so those of a hot key can be aggregated across many tasks and
    still yield exactly the vector that a single task would compute.
    """

    def __init__(self, settings: FactorSettings) -> None:
        factor_indices = range(settings.rank)
        penalty = f"count(*) * {float(settings.regularization)!r}D"
        gram = [
            f"sum(vector[{i}] * vector[{j}])" + (f" + {penalty}" if i == j else "")
            for i, j in itertools.combinations_with_replacement(factor_indices, 2)
        ]
        moments = [f"sum(vector[{i}] * rating)" for i in factor_indices]
        self._sums = [
            count("*").alias("n_ratings"),
            expr(f"array({', '.join(gram)}) AS gram"),
            expr(f"array({', '.join(moments)}) AS moments"),
        ]
        self._solution = arrow_udf(solve_systems, "array<double>")("gram", "moments")

    def fit(self, entity: str, ratings_with_vectors: DataFrame) -> DataFrame:
        """Return `n_ratings` and `vector` per id, from ratings joined to the other side's vectors."""
        systems = ratings_with_vectors.groupBy(f"{entity}_id").agg(*self._sums)
        return systems.select(
            f"{entity}_id", "n_ratings", self._solution.alias("vector")
        )


def _quantize_factors(factors: list[Column]) -> Column:
    return array(
        *[rint(factor / _QUANTIZATION_STEP) * _QUANTIZATION_STEP for factor in factors]
    )


def _initial_vector(settings: FactorSettings) -> Column:
    """Build a movie's initial vector deterministically from its id and the seed."""
    noise = [
        xxhash64(lit(settings.seed), lit(i), "id") * (_INIT_NOISE / 2**63)
        for i in range(1, settings.rank)
    ]
    return _quantize_factors([lit(1.0), *noise])
