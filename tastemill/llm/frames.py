"""DataFrame helpers shared by several operators. None of them runs Python on the executors."""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    call_function,
    col,
    collect_set,
    desc,
    explode,
    expr,
    get,
    lit,
    monotonically_increasing_id,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from tastemill.plans.ordering import top_k
from tastemill.plans.scratch import materialize, materialize_with_count
from tastemill.plans.skew import hash_shard, get_shuffle_partitions


def unique_column_name(df: DataFrame, name: str = "_work") -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def deduplicate_by_id(df: DataFrame, id_col: str, *order_cols: str) -> DataFrame:
    """Keep one row per id: the greatest by `order_cols`, with ties broken by the other columns.

    Rows with a null id are all kept. If there are no duplicates, only the id column is scanned.
    """
    has_id = col(id_col).isNotNull()
    id_counts_df = df.filter(has_id).groupBy(col(id_col).alias("id")).count()
    if id_counts_df.filter("count > 1").count() == 0:
        return df
    rank_col = unique_column_name(df)
    order_by = [*map(desc, order_cols), to_json(struct("*")).desc()]
    deduplicated_df = top_k(df.filter(has_id), [id_col], order_by, 1, rank_col).drop(
        rank_col
    )
    return materialize(deduplicated_df.union(df.filter(~has_id)))


def sample_by_hash(df: DataFrame, n_rows: int, seed: int) -> DataFrame:
    """Return up to `n_rows` distinct rows with the lowest hashes, ordered by hash.

    Only a small multiple of `n_rows` is sorted. `df` is scanned more than once, with extra passes
    if most of its rows are duplicates, so it should be cheap to scan.
    """
    uniform_hash = shiftrightunsigned(xxhash64(lit(seed), *df.columns), 11) / float(
        1 << 53
    )
    fraction = 2 * n_rows / max(df.count(), 1)
    while True:
        candidates_df, n_candidates = materialize_with_count(
            df.filter(uniform_hash < fraction).distinct()
        )
        if n_candidates >= n_rows or fraction >= 1:
            return candidates_df.orderBy(uniform_hash, *df.columns).limit(n_rows)
        fraction *= 2 * n_rows / max(n_candidates, 1)


def join_as_struct(
    df: DataFrame, right_df: DataFrame, id_col: str, how: str
) -> tuple[DataFrame, str]:
    """Join `right_df` on its `id` as one struct column; return the result and that column's name."""
    struct_col = unique_column_name(df, "_found")
    struct_df = right_df.select(struct("*").alias(struct_col))
    return df.join(struct_df, col(id_col) == col(struct_col)["id"], how), struct_col


def with_group_aggregates(
    df: DataFrame, key: str, salt_by: str, **agg_exprs: Column
) -> DataFrame:
    """Add group-level aggregates to each row. Rows with a null `key` form one group.

    Rows are salted by `salt_by`, and a group's aggregates are replicated once per salt present in
    the group. This spreads a skewed key's join across all tasks without replicating one-row groups.
    """
    salt = hash_shard(lit(get_shuffle_partitions(df)), salt_by)
    salted_df = df.withColumns({"_key": struct(key), "_salt": salt})
    aggregates = [aggregate.alias(name) for name, aggregate in agg_exprs.items()]
    aggregated_df = salted_df.groupBy("_key").agg(
        collect_set("_salt").alias("_salt"), *aggregates
    )
    replicated_df = aggregated_df.withColumn("_salt", explode("_salt"))
    return salted_df.join(replicated_df, ["_key", "_salt"]).drop("_key", "_salt")


def with_prefix_sums(
    df: DataFrame, order_by: Sequence[str | Column], **value_exprs: Column
) -> DataFrame:
    """Add a column for each entry in `value_exprs` with its sum over all preceding rows.

    Rows are range-partitioned, sorted and materialized. Each partition computes local prefix sums,
    then adds the totals of the preceding partitions, which take only one row per partition.
    """
    position_cols = {
        "_range": spark_partition_id(),
        "_at": monotonically_increasing_id(),
    }
    sorted_df = materialize(df.orderBy(*order_by).withColumns(position_cols))

    def sum_preceding(value: Column, *partition_cols: str) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy("_at")
        return (
            F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, 0)) - value
        )

    partition_totals_df = sorted_df.groupBy("_range").agg(
        F.min("_at").alias("_at"),
        *[F.sum(value).alias(name) for name, value in value_exprs.items()],
    )
    partition_offsets = struct(
        *[sum_preceding(col(name)).alias(name) for name in value_exprs]
    )
    prefix_sums = [
        (col("_base")[name] + sum_preceding(value, "_range")).alias(name)
        for name, value in value_exprs.items()
    ]
    offsets_df = broadcast(
        partition_totals_df.select("_range", partition_offsets.alias("_base"))
    )
    return sorted_df.join(offsets_df, "_range").select(*df.columns, *prefix_sums)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once however often `body` references it."""
    return transform(array(value), lambda x: body(x))[0]


def int_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division that is exact for all 64-bit values."""
    return call_function("div", dividend, lit(divisor))


def long_array(values: Iterable[int]) -> Column:
    """Build an array literal of 64-bit integers."""
    return expr(f"array({', '.join(f'{value:d}L' for value in values)})").cast(
        "array<long>"
    )


def count_leading(
    values: Column, predicate: Callable[[Column], Column], max_size: int
) -> Column:
    """Count the elements that satisfy `predicate` by binary search. They must form a prefix."""
    steps = long_array(1 << bit for bit in reversed(range(max_size.bit_length())))

    def advance(count: Column, step: Column) -> Column:
        return when(predicate(get(values, count + step - 1)), count + step).otherwise(
            count
        )

    return F.aggregate(steps.cast("array<int>"), lit(0), advance)
