"""Partitioning of ratings into blocks to reduce the number of vectors shuffled between them.

A block needs the other side's vector for each of its ratings. With ids hash-partitioned into many
blocks, that is about one vector per rating. Related users and movies are therefore clustered first
by label propagation (Raghavan, Albert and Kumara, 2007) and co-located in one block. The labels
only affect where sums are computed, never their values.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    mode,
    when,
)

from tastemill.operators.ratings import RATING_KEY, explode_by_entity
from tastemill.plans.limits import KEY_ROWS
from tastemill.plans.scratch import materialize, materialize_with_metrics
from tastemill.plans.skew import hash_shard, repartition_by_size

OTHER_SIDE = {"user": "movie", "movie": "user"}

# Up to this many blocks, sending every vector to all of them is cheaper than label propagation.
_SMALL_BLOCK_COUNT = 4

# Ratings per block above which a movie is popular: its partial sums are cheaper to shuffle than its
# raters' vectors.
_POPULAR_PER_BLOCK = 32

# Fraction of all ratings that popular movies must account for to justify an extra aggregation step.
_POPULAR_SHARE = 0.05


def assign_rating_blocks(
    ratings: DataFrame, n_ratings: int, n_blocks: int
) -> tuple[DataFrame, set[str]]:
    """Add `user_block` and `movie_block`, the blocks where a rating is used to fit each side.

    All ratings of an id go to one block, unless it is flagged `user_split` or `movie_split`, in
    which case each is co-located with the other side's id. Also returns the sides with split ids.
    """
    max_rows = KEY_ROWS.of(ratings)
    if n_blocks <= _SMALL_BLOCK_COUNT and n_ratings <= max_rows:
        hashed_blocks = {
            f"{side}_block": hash_shard(lit(n_blocks), f"{side}_id")
            for side in OTHER_SIDE
        }
        split_flags = {f"{side}_split": lit(False) for side in OTHER_SIDE}
        return ratings.withColumns(hashed_blocks | split_flags), set()

    flagged, split_sides = _flag_hot_keys(ratings, n_ratings, n_blocks, max_rows)
    assigned = _with_home_blocks(
        materialize(_propagate_labels(flagged)), n_ratings, n_blocks
    )
    block_cols = {
        f"{side}_block": when(~col(f"{side}_split"), col(f"{side}_home"))
        .when(~col(f"{other_side}_split"), col(f"{other_side}_home"))
        .otherwise(hash_shard(lit(n_blocks), *RATING_KEY))
        for side, other_side in OTHER_SIDE.items()
    }
    return assigned.withColumns(block_cols), split_sides


def _flag_hot_keys(
    ratings: DataFrame, n_ratings: int, n_blocks: int, max_rows: int
) -> tuple[DataFrame, set[str]]:
    """Add `user_split`, `movie_split` and `is_popular` flags, and return the sides to split."""
    n_rows = col("count")
    is_movie = col("entity") == "movie"
    is_popular_movie = is_movie & (n_rows > _POPULAR_PER_BLOCK * n_blocks)
    rating_counts = explode_by_entity(ratings).groupBy("entity", "entity_id").count()
    hot_keys, needs_split = materialize_with_metrics(
        rating_counts.filter(is_popular_movie | (n_rows > max_rows)),
        user=count_if(~is_movie) > 0,
        movie=(count_if(is_movie & (n_rows > max_rows)) > 0)
        | (F.sum(when(is_movie, n_rows)) > _POPULAR_SHARE * n_ratings),
    )
    flagged = ratings
    for side in OTHER_SIDE:
        side_hot_keys = hot_keys.filter(col("entity") == side).select(
            "entity_id", "count"
        )
        flagged = flagged.join(
            broadcast(side_hot_keys.toDF(f"{side}_id", side)), f"{side}_id", "left"
        )
    is_popular = col("movie").isNotNull()
    flagged = flagged.select(
        *ratings.columns,
        is_popular.alias("is_popular"),
        col("user").isNotNull().alias("user_split"),
        (is_popular & lit(bool(needs_split["movie"]))).alias("movie_split"),
    )
    return flagged, {side for side in OTHER_SIDE if needs_split[side]}


def _propagate_labels(flagged: DataFrame) -> DataFrame:
    """Add `user_label` and `movie_label`. Users and movies alternately take the most frequent label
    among their neighbors. Popular movies connect all clusters, so their labels are ignored.
    """
    is_popular = col("is_popular")

    def mode_over(labels: Column, *partition_cols: str | Column) -> Column:
        return mode(labels, deterministic=True).over(
            Window.partitionBy(*partition_cols)
        )

    def update_user_labels(df: DataFrame) -> DataFrame:
        user_key = ["user_id", when(col("user_split"), col("movie_id"))]
        label = mode_over(when(~is_popular, col("movie_label")), *user_key)
        label = coalesce(label, F.hash("user_id"))
        return repartition_by_size(df, *user_key).withColumn("user_label", label)

    def update_movie_labels(df: DataFrame) -> DataFrame:
        label = mode_over(col("user_label"), "movie_id")
        return repartition_by_size(df, "movie_id").withColumn("movie_label", label)

    seeded = flagged.withColumn("movie_label", F.hash("movie_id"))
    niche_ratings = seeded.filter(~is_popular)
    for _ in range(2):
        niche_ratings = update_movie_labels(update_user_labels(niche_ratings)).drop(
            "user_label"
        )
    return update_user_labels(
        niche_ratings.unionByName(seeded.filter(is_popular))
    ).drop("is_popular")


def _with_home_blocks(labeled: DataFrame, n_ratings: int, n_blocks: int) -> DataFrame:
    """Map labels to the blocks `user_home` and `movie_home`. A label with more than a quarter of a
    block's ratings is salted by id across several blocks, to keep block sizes balanced.
    """
    labels = labeled.select(explode(array("user_label", "movie_label")).alias("label"))
    n_salts = ceil(count("*") * (2 * n_blocks / n_ratings)).alias("n_pieces")
    large_labels = materialize(
        labels.groupBy("label").agg(n_salts).filter("n_pieces > 1")
    )
    for side in OTHER_SIDE:
        label_col = f"{side}_label"
        salt = hash_shard(coalesce("n_pieces", lit(1)), f"{side}_id")
        home_block = (hash_shard(lit(n_blocks), label_col) + salt) % n_blocks
        joined = labeled.join(
            broadcast(large_labels.toDF(label_col, "n_pieces")), label_col, "left"
        )
        labeled = joined.withColumn(f"{side}_home", home_block).drop("n_pieces")
    return labeled
