"""Block-partitioned neighbor search that avoids shuffling one row per pair of users.

Each user is assigned to one home block, which receives all ratings of the niche movies that its
users have rated or need predictions for. A rating is shuffled once to each such block, however many
users it is compared with there. To limit this replication, each movie is labeled with the MinHash
of its raters, and users with the same most frequent label form a cluster (`circle`) that shares a
home block. Labels affect only placement, never the computed sums.

Ratings of popular movies are excluded from the blocks. Instead, each user has a bitmask of the
popular movies they have rated, which tells the block whose sums may be incomplete.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bool_or,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    lit,
    mode,
    when,
)

from tastemill.functions.stats import COMPARISON_DECIMALS, ZERO_VARIANCE_TOLERANCE
from tastemill.kernels.neighbors import (
    NICHE_TARGET,
    POPULAR_TARGET,
    RATING,
    SUM_COLUMNS,
    Tolerances,
    SelectionRule,
    shortlist_neighbors,
)
from tastemill.operators.ratings import RATING_KEY
from tastemill.plans.limits import BLOCK_MEETINGS, CROWD_SIZE
from tastemill.plans.scratch import materialize, materialize_with_metrics
from tastemill.plans.skew import (
    HotKeys,
    hash_shard,
    get_shuffle_partitions,
    repartition_by_size,
)

# Expands each row into the rows it represents, with new ids and a numeric `copy` column, and passes
# other columns through unchanged. Different copies never share an id.
ExpandFn = Callable[[DataFrame], DataFrame]

_NEIGHBOR_LISTS_SCHEMA = (
    "user_id bigint, movie_id bigint, neighbor_id bigint, neighbor_rating double,"
    " neighbor_rank int, n_common bigint, "
    + ", ".join(f"{name} double" for name in SUM_COLUMNS)
)

# Number of user-to-user comparisons that take about as long to aggregate as a task takes to start.
_COMPARISONS_PER_TASK = 200_000

_BLOCKS_PER_TASK = 4


def cluster_movies_by_raters(ratings: DataFrame) -> DataFrame:
    """Return each movie's `n_rows` and a MinHash `label` that movies with similar raters tend to share."""
    label = F.min(F.hash("user_id")).alias("label")
    return ratings.groupBy("movie_id").agg(count("*").alias("n_rows"), label)


@dataclass(frozen=True)
class Circles:
    """Niche ratings and targets (`rows`), each with its user's `home` block out of `n_blocks`.

    `home` is null for users who need no neighbor search, and for users who need too many
    comparisons to fit in one block. The latter, if any, are listed in `oversized`.
    """

    rows: DataFrame
    n_blocks: int
    has_targets: bool
    oversized: DataFrame | None

    @classmethod
    def of(
        cls,
        ratings: DataFrame,
        targets: DataFrame | None,
        movies: DataFrame,
        hot_movies: HotKeys,
    ) -> "Circles":
        """Assign blocks to the users in `targets`, or to all users if it is None, using `movies`,
        the materialized result of `cluster_movies_by_raters`."""
        rows = ratings.withColumn("is_target", lit(False))
        if targets is not None:
            rows = rows.unionByName(targets.withColumn("is_target", lit(True)), True)
        column_types = {"user_id": "long", "movie_id": "long", "rating": "double"}
        rows = rows.dropna(subset=RATING_KEY).withColumns(
            {n: col(n).cast(t) for n, t in column_types.items()}
        )
        enriched = hot_movies.join(rows, movies, "left").fillna(0, ["n_rows"])
        rows, metrics = materialize_with_metrics(
            _with_user_clusters(
                enriched, HotKeys.find(rows, "user_id"), everyone=targets is None
            ),
            meetings=F.sum(when(col("circle").isNotNull(), col("meetings"))),
            n_oversized=count_if("is_oversized"),
        )
        n_comparisons = metrics["meetings"] or 0
        n_tasks = min(
            get_shuffle_partitions(rows), n_comparisons // _COMPARISONS_PER_TASK + 1
        )
        n_blocks = max(n_tasks, math.ceil(n_comparisons / BLOCK_MEETINGS.of(rows)))
        oversized = None
        if metrics["n_oversized"]:
            oversized = materialize(
                rows.filter("is_oversized").select("user_id").distinct()
            )
        assigned = _with_home_blocks(
            rows.filter("kind IS NOT NULL"), n_comparisons, n_blocks
        )
        assigned = assigned.drop("circle", "meetings", "is_oversized")
        return cls(assigned, n_blocks, targets is not None, oversized)

    def shortlists(
        self, rule: SelectionRule, expand: ExpandFn | None = None
    ) -> DataFrame:
        """Run `shortlist_neighbors` on every block. Rows are expanded only after their last shuffle."""
        tolerances = Tolerances(COMPARISON_DECIMALS, ZERO_VARIANCE_TOLERANCE)
        per_target = self.has_targets

        def search_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for chunk in shortlist_neighbors(
                rule, tolerances, per_target, pa.Table.from_batches(batches)
            ):
                yield from chunk.to_batches()

        min_partitions = min(self.n_blocks, get_shuffle_partitions(self.rows))
        rows = self._blocks().repartitionById(
            max(min_partitions, self.n_blocks // _BLOCKS_PER_TASK), "block"
        )
        blocks = (
            expand(rows).groupBy("block", "copy") if expand else rows.groupBy("block")
        )
        return blocks.applyInArrow(search_block, _NEIGHBOR_LISTS_SCHEMA)

    def _blocks(self) -> DataFrame:
        """Route each target to its user's `block` and each rating to every block that needs its movie."""
        kind = col("kind")
        targets = self.rows.filter((kind != RATING) & col("home").isNotNull())
        requested_movies = (
            targets.filter(kind == NICHE_TARGET).select("movie_id", "home").distinct()
        )
        return (
            repartition_by_size(
                self.rows.filter(kind == RATING).unionByName(requested_movies, True),
                "movie_id",
            )
            .withColumn(
                "block", collect_set("home").over(Window.partitionBy("movie_id"))
            )
            .filter(kind == RATING)
            .withColumn("block", explode("block"))
            .unionByName(targets.withColumn("block", col("home")))
            .withColumn("is_home", col("home").eqNullSafe(col("block")))
            .drop("home")
        )


def _with_user_clusters(
    rows: DataFrame, hot_users: HotKeys, everyone: bool
) -> DataFrame:
    """Add each row's `kind` (null for ratings of popular movies), its comparison count (`meetings`),
    and its user's cluster (`circle`) and `mask`. A popular target's mask is that movie's own bit.
    """
    is_target = col("is_target")
    is_popular = col("n_rows") > CROWD_SIZE.of(rows)
    is_hot_user = hot_users.is_hot()
    partition_keys = [
        "user_id",
        *([when(is_hot_user, col("movie_id"))] if hot_users.shards else []),
    ]
    user_window = Window.partitionBy(*partition_keys)

    n_comparisons = when(is_popular, 1).otherwise(col("n_rows") + 1)
    needs_neighbors = lit(everyone) | bool_or(is_target).over(user_window)
    fits_in_block = ~is_hot_user & (
        F.sum(n_comparisons).over(user_window) <= BLOCK_MEETINGS.of(rows)
    )
    label = mode(when(~is_popular, col("label")), deterministic=True).over(user_window)
    movie_bit = when(
        is_popular, expr("shiftleft(1L, pmod(hash(movie_id), 64))")
    ).otherwise(0)
    mask = (
        when(is_target & is_popular, movie_bit)
        .when(is_hot_user, -1)
        .otherwise(bit_or(when(is_target, 0).otherwise(movie_bit)).over(user_window))
    )
    kind = when(is_target & is_popular, POPULAR_TARGET).when(is_target, NICHE_TARGET)
    new_cols = {
        "kind": kind.when(~is_popular, RATING),
        "meetings": n_comparisons,
        "mask": mask,
        "circle": when(
            needs_neighbors & fits_in_block, coalesce(label, F.hash("user_id"))
        ),
        "is_oversized": needs_neighbors & ~fits_in_block,
    }
    return (
        repartition_by_size(rows, *partition_keys)
        .withColumns(new_cols)
        .drop("is_target", "n_rows", "label")
    )


def _with_home_blocks(rows: DataFrame, n_comparisons: int, n_blocks: int) -> DataFrame:
    """Add each cluster's `home` block, sharding clusters with over half a block's comparisons."""
    has_home = col("circle").isNotNull()
    if n_blocks == 1:
        return rows.withColumn("home", when(has_home, 0))
    n_shards = ceil(F.sum("meetings") * (2 * n_blocks / n_comparisons)).alias(
        "n_pieces"
    )
    large_clusters = materialize(
        rows.filter(has_home).groupBy("circle").agg(n_shards).filter("n_pieces > 1")
    )
    shard = hash_shard(coalesce("n_pieces", lit(1)), "user_id")
    home_block = when(
        has_home, (hash_shard(lit(n_blocks), "circle") + shard) % n_blocks
    )
    return (
        rows.join(broadcast(large_clusters), "circle", "left")
        .withColumn("home", home_block)
        .drop("n_pieces")
    )
