"""Exact top-k recommendations from a factor model, using pruned maximum inner product search.

A score is bounded by the product of the two vectors' norms (Teflioudi et al., 2015). Movies are
therefore scored in blocks by descending norm, and a user is pruned once no remaining movie can
enter their top k. In a large catalog, that usually happens after a few percent of the movies.
"""

import functools
import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_list, desc, expr, lit, sqrt

from tastemill.functions.vectors import dot
from tastemill.kernels.linear import highest_products
from tastemill.operators.prediction.factors import FactorModel
from tastemill.plans.groups import match_in_blocks
from tastemill.plans.limits import BLOCK_VECTORS
from tastemill.plans.ordering import top_k, with_row_index
from tastemill.plans.scratch import materialize, materialize_with_count
from tastemill.plans.skew import (
    HotKeys,
    explode_shards,
    get_shuffle_partitions,
    repartition_by_keys,
)

# Each pass extends the scanned prefix of the catalog by this factor.
_EXPANSION_FACTOR = 4

# Number of blocks a user is scored against per task. Reduces user vector replication by this factor.
_BLOCKS_PER_CELL = 8


def recommend_top_movies(
    model: FactorModel, rated: DataFrame, k: int = 10, min_ratings: int = 5
) -> DataFrame:
    """Return each user's exact top `k` movies not in `rated` with at least `min_ratings` ratings."""
    eligible_movies = _get_vectors_with_norm(model, "movie").filter(
        col("n_ratings") >= min_ratings
    )
    catalog = _Catalog.of(eligible_movies, rated)
    active_users = _get_vectors_with_norm(model, "user").withColumn(
        "bar", lit(-math.inf)
    )
    blocks, finished_dfs = range(1), []
    scores = catalog.top_scores(active_users, active_users.count(), blocks, k)
    while True:
        top_movies = top_k(scores, ["id"], [desc("value"), "match_id"], k, "rank")
        if blocks.stop >= catalog.n_blocks:
            break
        top_movies = materialize(top_movies)
        kth_scores = top_movies.filter(col("rank") == k)
        unfinished_users = _find_unfinished_users(
            active_users, kth_scores, catalog.longest_in(blocks.stop)
        )
        active_users, n_active = materialize_with_count(unfinished_users)
        if not n_active:
            break
        finished_dfs.append(top_movies.join(active_users, "id", "left_anti"))
        blocks = range(
            blocks.stop, min(catalog.n_blocks, _EXPANSION_FACTOR * blocks.stop)
        )
        previous_scores = top_movies.join(active_users, "id", "left_semi").drop("rank")
        scores = previous_scores.unionByName(
            catalog.top_scores(active_users, n_active, blocks, k)
        )

    return functools.reduce(DataFrame.unionByName, finished_dfs, top_movies).select(
        col("id").alias("user_id"),
        col("rank").alias("movie_rank"),
        col("match_id").alias("movie_id"),
        col("value").alias("score"),
    )


def _get_vectors_with_norm(model: FactorModel, entity: str) -> DataFrame:
    norm = sqrt(dot(col("vector"), col("vector"), model.settings.rank))
    return (
        model.side(entity)
        .withColumnRenamed(f"{entity}_id", "id")
        .withColumn("length", norm)
    )


def _find_unfinished_users(
    users: DataFrame, kth_scores: DataFrame, max_remaining_norm: float
) -> DataFrame:
    """Return users with fewer than k results, or whose k-th score a remaining movie could reach.
    That score becomes their pruning threshold, `bar`."""
    return (
        users.join(kth_scores, "id", "left")
        .withColumn("bar", coalesce("value", lit(-math.inf)))
        .filter(col("bar") <= col("length") * max_remaining_norm)
        .select(*users.columns)
    )


@dataclass(frozen=True)
class _Catalog:
    """The `movies` split into blocks by descending norm, with the `rated` pairs to exclude."""

    movies: DataFrame
    rated: DataFrame
    blockbusters: HotKeys
    n_blocks: int

    @classmethod
    def of(cls, movies: DataFrame, rated: DataFrame) -> "_Catalog":
        block_size = BLOCK_VECTORS.of(movies)
        ranked = with_row_index(movies, [desc("length"), "id"], "index")
        block = expr(f"cast(index div {block_size} AS int)")
        movies, n_movies = materialize_with_count(ranked.withColumn("block", block))
        keyed_movies = movies.withColumnRenamed("id", "movie_id")
        hot_movies = HotKeys.find(keyed_movies, "movie_id", F.max("n_ratings"))
        return cls(movies, rated, hot_movies, math.ceil(n_movies / block_size))

    def longest_in(self, block: int) -> float:
        return self.movies.filter(col("block") == block).agg(F.max("length")).first()[0]

    def top_scores(
        self, users: DataFrame, n_users: int, blocks: range, k: int
    ) -> DataFrame:
        """Return each user's top `k` unseen movies per cell of `blocks` that score at least `bar`."""
        n_cells = math.ceil(len(blocks) / _BLOCKS_PER_CELL)
        movies_in_range = self.movies.filter(
            col("block").between(blocks[0], blocks[-1])
        )
        candidates = materialize(
            movies_in_range.selectExpr("id", "vector", f"block % {n_cells} AS cell")
        )
        seen_movies = (
            self.blockbusters.join(
                self.rated, candidates.selectExpr("id AS movie_id", "cell")
            )
            .groupBy(col("user_id").alias("id"), "cell")
            .agg(collect_list("movie_id").alias("seen"))
        )
        queries = users.select(
            "id", "vector", "bar", explode_shards(lit(n_cells)).alias("cell")
        )
        cell_size = BLOCK_VECTORS.of(users) * len(blocks) / n_cells
        n_tasks = min(
            get_shuffle_partitions(users),
            users.sparkSession.sparkContext.defaultParallelism * 2,
        )
        return match_in_blocks(
            probes=queries.join(seen_movies, ["id", "cell"], "left"),
            # Each cell is replicated per user stripe; repartition so one task doesn't do it all.
            targets=repartition_by_keys(candidates, "id"),
            probe_stripes=lit(math.ceil(max(n_tasks / n_cells, n_users / cell_size))),
            target_stripes=lit(1),
            kernel=functools.partial(highest_products, k),
        )
