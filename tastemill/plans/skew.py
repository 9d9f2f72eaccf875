"""Join and repartitioning helpers for skewed keys."""

from collections.abc import Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    spark_partition_id,
    try_element_at,
    when,
    xxhash64,
)

from tastemill.plans.limits import KEY_ROWS, TASK_BYTES, TILE_ROWS
from tastemill.plans.scratch import materialize_with_count
from tastemill.session import SHUFFLE_PARTITIONS
from tastemill.sources import filesystem

# Max keys to salt in one join. Any other key holds under 1/500 of the rows.
MAX_HOT_KEYS = 500

# Max copies of a row to generate in one task.
_RANKS_PER_TASK = 4_096


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's initial number of shuffle partitions."""
    return int(df.sparkSession.conf.get(SHUFFLE_PARTITIONS))


def repartition_by_keys(df: DataFrame, *keys: str | Column) -> DataFrame:
    """Hash-partition by `keys` into the full shuffle partition count, for compute-heavy steps.

    Adaptive execution sizes partitions by bytes and would coalesce such a step into few tasks.
    """
    return df.repartition(get_shuffle_partitions(df), *keys)


def repartition_by_size(df: DataFrame, *keys: str | Column) -> DataFrame:
    """Hash-partition by `keys`, with one partition per `TASK_BYTES` of input files.

    This is for steps that keep nearly all their rows in memory. Narrow rows compress so well that
    Spark would give one task many millions of them. A small DataFrame is returned unchanged.
    """
    n_tasks = _estimate_partitions_by_size(df)
    return df.repartition(n_tasks, *keys) if n_tasks > 1 else df


def repartition_wide(df: DataFrame, *keys: str | Column) -> DataFrame:
    """Act as `repartition_by_keys` or `repartition_by_size`, whichever gives more partitions."""
    return df.repartition(get_wide_partition_count(df), *keys)


def get_wide_partition_count(df: DataFrame) -> int:
    """Return the larger of the shuffle partition count and the estimate from input file size."""
    return max(get_shuffle_partitions(df), _estimate_partitions_by_size(df))


def _estimate_partitions_by_size(df: DataFrame) -> int:
    """Estimate partitions from input file size: one if it is small, else at least one per core."""
    spark = df.sparkSession
    n_bytes = sum(filesystem.size(spark, unquote(path)) for path in df.inputFiles())
    n_tasks = -(-n_bytes // TASK_BYTES.of(df))
    return max(n_tasks, spark.sparkContext.defaultParallelism) if n_tasks > 1 else 1


def hash_shard(n_shards: Column, *columns: str | Column) -> Column:
    """Assign one of `n_shards` shards by hash, so the result is deterministic on task retries."""
    return pmod(xxhash64(*columns), n_shards).cast("int")


def explode_shards(n_shards: Column) -> Column:
    """Replicate the row once for each of `n_shards` shards."""
    return explode(sequence(lit(0), (n_shards - 1).cast("int")))


def replicate_with_ranks(df: DataFrame, n_ranks: Column, rank_col: str) -> DataFrame:
    """Replicate each row `n_ranks` times, numbered from 0, splitting large counts across tasks."""
    with_last_rank = df.withColumn("_last", n_ranks.cast("long") - 1).filter(
        "_last >= 0"
    )
    chunks = with_last_rank.withColumn(
        rank_col, expr(f"explode(sequence(0, _last, {_RANKS_PER_TASK}))")
    )
    ranks = sequence(rank_col, least("_last", col(rank_col) + (_RANKS_PER_TASK - 1)))
    return (
        repartition_by_keys(chunks, *chunks.columns)
        .withColumn(rank_col, explode(ranks))
        .drop("_last")
    )


def find_oversized_groups(
    df: DataFrame, keys: Sequence[str], max_rows: int
) -> DataFrame | None:
    """Return the keys with more than `max_rows` rows and their `n_rows`, or None if none exist."""
    sizes = df.groupBy(*keys).agg(count("*").alias("n_rows"))
    oversized, n_oversized = materialize_with_count(
        sizes.filter(col("n_rows") > max_rows)
    )
    return oversized if n_oversized else None


@dataclass(frozen=True)
class HotKeys:
    """The skewed values of an id column, including null, and the number of salt shards for each."""

    key: str
    shards: dict[int | None, int]

    @classmethod
    def find(cls, df: DataFrame, key: str, size: Column | None = None) -> "HotKeys":
        """Detect hot keys in `df`. `size` is the aggregate for a key's rows, by default a count."""
        max_rows = KEY_ROWS.of(df)
        sizes = df.groupBy(key).agg(
            (count("*") if size is None else size).alias("n_rows")
        )
        largest = sizes.filter(col("n_rows") > max_rows).orderBy(desc("n_rows"), key)
        return cls(
            key, {value: -(-n // max_rows) for value, n in largest.take(MAX_HOT_KEYS)}
        )

    @classmethod
    def find_each(cls, df: DataFrame, keys: Sequence[str]) -> dict[str, "HotKeys"]:
        """Detect the hot keys of several id columns in a single pass."""
        max_rows = KEY_ROWS.of(df)
        sizes = df.select(posexplode(array(*keys))).groupBy("pos", "col").count()
        largest = sizes.filter(col("count") > max_rows).orderBy(
            desc("count"), "pos", "col"
        )
        hot_keys_by_col = {key: cls(key, {}) for key in keys}
        for key_index, value, n in largest.take(MAX_HOT_KEYS * len(keys)):
            hot_keys_by_col[keys[key_index]].shards[value] = -(-n // max_rows)
        return hot_keys_by_col

    @property
    def join_keys(self) -> list[str]:
        """The columns for joining the output of `salted` to the output of `copies`."""
        return [self.key, "_salt"] if self.shards else [self.key]

    def is_hot(self) -> Column:
        """Return whether a row has a hot key."""
        return self._n_shards() > 1 if self.shards else lit(False)

    def salted(self, facts: DataFrame) -> DataFrame:
        """Add a `_salt` column that distributes each hot key's rows across its shards."""
        if not self.shards:
            return facts
        # Hash the partition id too, so that even exact duplicates can get different salts.
        salt = hash_shard(self._n_shards(), spark_partition_id(), *facts.columns)
        return facts.withColumn("_salt", salt)

    def copies(self, lookup: DataFrame) -> DataFrame:
        """Replicate each hot key's row in `lookup` (one row per key) once per salt value."""
        return (
            lookup.withColumn("_salt", explode_shards(self._n_shards()))
            if self.shards
            else lookup
        )

    def join(
        self,
        facts: DataFrame,
        lookup: DataFrame,
        how: str = "inner",
        also_on: Sequence[str] = (),
    ) -> DataFrame:
        """Inner, left, semi or anti join `facts` to a table with few rows per key, with salting."""
        on = [*self.join_keys, *also_on]
        return self.salted(facts).join(self.copies(lookup), on, how).drop("_salt")

    def _n_shards(self) -> Column:
        key = col(self.key)
        entries = [
            f"{value}L, {n}L" for value, n in self.shards.items() if value is not None
        ]
        shard_map = expr(f"map({', '.join(entries)})").cast("map<long, long>")
        null_key_shards = when(key.isNull(), self.shards.get(None))
        return coalesce(try_element_at(shard_map, key), null_key_shards, lit(1))


def join_lookups(facts: DataFrame, **lookups: DataFrame) -> DataFrame:
    """Left join `facts`, on each named id column, to a lookup table with one row per id.

    `facts` is read twice, first to find the ids that need salting, so it should be cheap to scan.
    """
    for key, hot_keys in HotKeys.find_each(facts, list(lookups)).items():
        facts = hot_keys.join(facts, lookups[key], "left")
    return facts


def join_by_size(facts: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Inner join to a table with few rows per id, with one task per `TASK_BYTES` of input files.

    Unless one side is small enough to broadcast, the join sorts all its rows and is partitioned as
    in `repartition_by_size`. `facts` is then read twice, first to find the ids that need salting.
    """
    unsalted_join = facts.join(lookup, key)
    if (
        _estimate_partitions_by_size(lookup) == 1
        or _estimate_partitions_by_size(facts) == 1
    ):
        return unsalted_join
    hot_keys = HotKeys.find(facts, key)
    n_tasks = _estimate_partitions_by_size(unsalted_join)
    sides = hot_keys.salted(facts), hot_keys.copies(lookup)
    left, right = (side.repartition(n_tasks, *hot_keys.join_keys) for side in sides)
    return left.join(right.hint("merge"), hot_keys.join_keys).drop("_salt")


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    group_rows: DataFrame | None = None,
    n_tasks: int | None = None,
) -> DataFrame:
    """Run a many-to-many inner join, splitting each large key into tiles of bounded size.

    A key with n rows yields up to n * n results from few input bytes, so Spark's skew handling does
    not detect it. For a self-join, `group_rows` can supply the rows to count instead of both sides.
    """
    n_left = count_if("_left")
    n_right = count_if(~col("_left"))
    if group_rows is None:
        group_rows = left.select(*keys, lit(True).alias("_left"))
        group_rows = group_rows.union(right.select(*keys, lit(False)))
    else:
        n_left = n_right = count("*")
    tile_rows = TILE_ROWS.of(left)
    stripe_counts, n_large_keys = materialize_with_count(
        group_rows.groupBy(*keys)
        .agg(
            ceil(n_left / tile_rows).alias("_row"),
            ceil(n_right / tile_rows).alias("_column"),
        )
        .filter("_row > 1 OR _column > 1")
    )
    if not n_large_keys:
        return fan_out_join(left, right, keys, n_tasks)

    def assign_tiles(side: DataFrame, hash_col: str, replica_col: str) -> DataFrame:
        return side.join(stripe_counts, list(keys), "left").select(
            *side.columns,
            hash_shard(greatest(hash_col, lit(1)), *side.columns).alias(hash_col),
            explode_shards(greatest(replica_col, lit(1))).alias(replica_col),
        )

    tile_keys = ["_row", "_column"]
    sides = assign_tiles(left, *tile_keys), assign_tiles(right, *reversed(tile_keys))
    return fan_out_join(*sides, [*keys, *tile_keys], n_tasks).drop(*tile_keys)


def fan_out_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], n_tasks: int | None = None
) -> DataFrame:
    """Inner join on keys whose groups are known to be small, using `n_tasks` partitions (by
    default the session's shuffle partition count)."""
    n_tasks = n_tasks or get_shuffle_partitions(left)
    left, right = (side.repartition(n_tasks, *keys) for side in (left, right))
    return left.join(right.hint("merge"), list(keys))
