"""Helpers that apply an Arrow kernel to each group of rows or each block of a two-table join."""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame

from tastemill.plans.skew import (
    explode_shards,
    hash_shard,
    get_shuffle_partitions,
    repartition_by_keys,
)

# Multiplier on the shuffle partition count when processing a few slow groups.
_SLOW_GROUP_PARTITION_FACTOR = 8


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    kernel: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply `kernel` to every group. The caller must ensure that each group fits in one task."""
    return (
        repartition_by_keys(df, *keys)
        .groupBy(*keys)
        .applyInArrow(lambda group: kernel(group), schema)
    )


def map_slow_groups(
    df: DataFrame,
    keys: Sequence[str],
    kernel: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Like `map_groups`, but with more partitions, for groups that take seconds each. Otherwise
    several would hash to the same task, creating a straggler that delays the whole stage.
    """
    repartitioned = df.repartition(
        _SLOW_GROUP_PARTITION_FACTOR * get_shuffle_partitions(df), *keys
    )
    return repartitioned.groupBy(*keys).applyInArrow(
        lambda group: kernel(group), schema
    )


def stream_groups(
    df: DataFrame,
    keys: Sequence[str],
    kernel: Callable[[pa.Table], Iterator[pa.Table]],
    schema: str,
) -> DataFrame:
    """Like `map_groups`, but `kernel` yields its result in chunks, so output can be any size."""

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in kernel(pa.Table.from_batches(batches)):
            yield from chunk.to_batches()

    return (
        repartition_by_keys(df, *keys).groupBy(*keys).applyInArrow(apply_kernel, schema)
    )


def match_in_blocks(
    probes: DataFrame,
    targets: DataFrame,
    probe_stripes: Column,
    target_stripes: Column,
    kernel: Callable[[pa.Table, pa.Table], pa.Table],
    value_type: str = "double",
) -> DataFrame:
    """Apply `kernel` to all probe-target pairs within each `cell`, one block at a time.

    A cell's probes and targets are hash-partitioned by `id` into the given numbers of stripes, and
    each pair of stripes forms a block. The kernel returns rows of `id`, `match_id` and `value`.
    """
    block_keys = ["cell", "_row", "_column"]
    left = probes.withColumn("_row", hash_shard(probe_stripes, "id"))
    left = left.withColumn("_column", explode_shards(target_stripes))
    right = targets.withColumn("_column", hash_shard(target_stripes, "id"))
    right = right.withColumn("_row", explode_shards(probe_stripes))
    blocks = (
        repartition_by_keys(left, *block_keys)
        .groupBy(*block_keys)
        .cogroup(repartition_by_keys(right, *block_keys).groupBy(*block_keys))
    )
    return blocks.applyInArrow(
        lambda probe_block, target_block: kernel(probe_block, target_block),
        f"id long, match_id long, value {value_type}",
    )


def build_schema_ddl(df: DataFrame, columns: Sequence[str], *extra_fields: str) -> str:
    """Build a DDL schema string from `columns` of `df`, followed by the `extra_fields` DDL."""
    types = dict(df.dtypes)
    return ", ".join([*[f"`{name}` {types[name]}" for name in columns], *extra_fields])
