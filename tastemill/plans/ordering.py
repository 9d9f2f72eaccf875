"""Ranks, running totals and ordered lists that never sort an unbounded group in one task."""

import itertools
from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    greatest,
    lit,
    monotonically_increasing_id,
    row_number,
    sort_array,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from tastemill.plans.limits import KEY_ROWS
from tastemill.plans.scratch import materialize
from tastemill.plans.skew import find_oversized_groups, repartition_by_size

SortOrder = Sequence[str | Column]


def top_k(
    df: DataFrame, keys: Sequence[str], order: SortOrder, k: int, rank_col: str
) -> DataFrame:
    """Keep each group's first `k` rows, numbered from 1 in `rank_col`.

    Spark limits every group to `k` rows before the shuffle, so skewed groups cost nothing extra.
    That only applies up to a configured `k`; above it, large groups are ranked by a range sort.
    """
    if k > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        ranked = with_group_position(
            materialize(df), keys, order, rank_col, "_size"
        ).drop("_size")
        return ranked.filter(col(rank_col) <= k).withColumn(
            rank_col, col(rank_col).cast("int")
        )
    position = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank_col, position).filter(col(rank_col) <= k)


def with_row_index(df: DataFrame, order: SortOrder, output_col: str) -> DataFrame:
    """Add a consecutive zero-based row index in the given order."""
    sorted_df = _range_partition_and_sort(df, order)
    partition_stats = sorted_df.groupBy("_range").agg(
        count("*").alias("_sum"), F.min("_at").alias("_first")
    )
    index = col("_before") + col("_at") - col("_first")
    return _with_partition_offsets(sorted_df, partition_stats).select(
        *df.columns, index.alias(output_col)
    )


def with_running_total(
    df: DataFrame, order: SortOrder, value_col: str, output_col: str
) -> DataFrame:
    """Add the cumulative sum of `value_col`, up to and including the current row."""
    sorted_df = _range_partition_and_sort(df, order)
    partition_stats = sorted_df.groupBy("_range").agg(F.sum(value_col).alias("_sum"))
    running_window = (
        Window.partitionBy("_range")
        .orderBy("_at")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    total = col("_before") + F.sum(value_col).over(running_window)
    return _with_partition_offsets(sorted_df, partition_stats).select(
        *df.columns, total.alias(output_col)
    )


def with_preceding_aggregates(
    df: DataFrame, order: SortOrder, sums: Mapping[str, str], maxima: Mapping[str, str]
) -> DataFrame:
    """Add sums and maxima over all preceding rows. Both mappings are output to input column."""
    sorted_df = _range_partition_and_sort(df, order)
    aggregates = {name: (F.sum, value_col) for name, value_col in sums.items()}
    aggregates.update({name: (F.max, value_col) for name, value_col in maxima.items()})
    partition_stats = sorted_df.groupBy("_range").agg(
        *[f(v).alias(n) for n, (f, v) in aggregates.items()]
    )
    preceding_partitions = Window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = [
        f(name).over(preceding_partitions).alias(name)
        for name, (f, _) in aggregates.items()
    ]
    preceding_rows = (
        Window.partitionBy("_range")
        .orderBy("_at")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    new_cols = {
        n: zeroifnull(n) + zeroifnull(F.sum(v).over(preceding_rows))
        for n, v in sums.items()
    }
    new_cols.update(
        {n: greatest(n, F.max(v).over(preceding_rows)) for n, v in maxima.items()}
    )
    with_offsets = sorted_df.join(
        broadcast(partition_stats.select("_range", *offsets)), "_range"
    )
    return with_offsets.withColumns(new_cols).select(*df.columns, *new_cols)


def _range_partition_and_sort(df: DataFrame, order: SortOrder) -> DataFrame:
    """Range-sort the rows and materialize their partition ids and positions to keep them stable."""
    position_cols = {
        "_range": spark_partition_id(),
        "_at": monotonically_increasing_id(),
    }
    return materialize(df.orderBy(*order).withColumns(position_cols))


def _with_partition_offsets(
    sorted_df: DataFrame, partition_stats: DataFrame
) -> DataFrame:
    """Add `_before`, the total `_sum` of all preceding partitions.

    `partition_stats` has one row per partition at any data size, so it is summed on the driver.
    """
    table = partition_stats.toArrow().sort_by("_range")
    sums = table["_sum"]
    offsets = list(
        itertools.accumulate((value or 0 for value in sums.to_pylist()), initial=0)
    )
    table = table.append_column("_before", pa.array(offsets[:-1], sums.type))
    return sorted_df.join(
        broadcast(sorted_df.sparkSession.createDataFrame(table)), "_range"
    )


def with_group_position(
    df: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    position_col: str,
    size_col: str,
) -> DataFrame:
    """Add each row's one-based position in its group and the size of that group.

    Keys must not be null. `df` is read more than once, so it should be cheap to scan.
    """
    group_window = Window.partitionBy(*keys)
    window_cols = {
        position_col: row_number().over(group_window.orderBy(*order)).cast("long"),
        size_col: count("*").over(group_window),
    }
    large_groups = find_oversized_groups(df, keys, KEY_ROWS.of(df))
    if large_groups is None:
        return df.withColumns(window_cols)
    numbered = _number_large_groups(df, large_groups, keys, order)
    return (
        df.join(large_groups, list(keys), "left_anti")
        .withColumns(window_cols)
        .unionByName(
            numbered.withColumnsRenamed({"_position": position_col, "n_rows": size_col})
        )
    )


def _number_large_groups(
    df: DataFrame, large_groups: DataFrame, keys: Sequence[str], order: SortOrder
) -> DataFrame:
    """Number the rows of `large_groups` using a range sort, which splits them across tasks."""
    indexed = with_row_index(
        df.join(large_groups, list(keys)), [*keys, *order], "_index"
    )
    group_offsets = materialize(
        indexed.groupBy(*keys).agg(F.min("_index").alias("_start"))
    )
    return (
        indexed.join(group_offsets, list(keys))
        .withColumn("_position", col("_index") - col("_start") + 1)
        .drop("_index", "_start")
    )


def collect_ordered_lists(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    separator: str,
    **entries: Column
) -> DataFrame:
    """Return one row per group with `n_entries` and, for each of `entries`, a string concatenating
    the group's values in ascending `order`. Null values are skipped, and the string is null if no
    values remain. Keys must not be null.

    A large group is sorted and concatenated in fragments across tasks; only the resulting strings
    are merged in one task. `df` is read more than once, so it should be cheap to scan.
    """
    lists, fragments = collect_list_fragments(df, keys, order, separator, **entries)
    if fragments is None:
        return lists
    return lists.unionByName(
        _concat_sorted_parts(fragments, keys, ["fragment"], separator, list(entries))
    )


def collect_list_fragments(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    separator: str,
    **entries: Column
) -> tuple[DataFrame, DataFrame | None]:
    """Return the ordered lists of groups that fit in one task, and fragments of any larger groups.

    Each fragment has a one-based `fragment` number and exactly `KEY_ROWS` entries unless `is_last`
    is true. See `collect_ordered_lists` for the list format.
    """
    string_cols = [entry.cast("string").alias(name) for name, entry in entries.items()]
    rows = df.select(*keys, *order, *string_cols, lit(1).alias("n_entries"))
    entry_names = list(entries)
    max_rows = KEY_ROWS.of(df)
    large_groups = find_oversized_groups(df, keys, max_rows)
    small_group_rows = (
        rows
        if large_groups is None
        else rows.join(large_groups, list(keys), "left_anti")
    )
    lists = _concat_sorted_parts(
        repartition_by_size(small_group_rows, *keys),
        keys,
        order,
        separator,
        entry_names,
    )
    if large_groups is None:
        return lists, None
    fragment, last_fragment = (
        ceil(col(name) / max_rows) for name in ("_position", "n_rows")
    )
    fragment_cols = {"fragment": fragment, "is_last": fragment == last_fragment}
    large_group_rows = _number_large_groups(
        rows, large_groups, keys, order
    ).withColumns(fragment_cols)
    return lists, _concat_sorted_parts(
        large_group_rows, [*keys, *fragment_cols], ["_position"], separator, entry_names
    )


def _concat_sorted_parts(
    parts: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    separator: str,
    entry_names: list[str],
) -> DataFrame:
    sorted_parts = sort_array(collect_list(struct(*order, *entry_names))).alias(
        "_parts"
    )
    non_null_counts = [count(name).alias(name) for name in entry_names]
    concatenated = [
        when(col(name) > 0, array_join(col("_parts")[name], separator)).alias(name)
        for name in entry_names
    ]
    lists = parts.groupBy(*keys).agg(
        F.sum("n_entries").alias("n_entries"), sorted_parts, *non_null_counts
    )
    return lists.select(*keys, "n_entries", *concatenated)
