"""Tests for minimax sharding against a dynamic programming reference."""

import itertools
import random
from collections import defaultdict

import numpy as np
import pytest

from tastemill.llm.sharding import assign_shards, write_shards
from tests.compare import assert_rows_equal
from tests.llm.corpus import documents

SCHEMA = "doc_id long, size long, group string"


def min_max_shard_size(sizes: list[int], n_shards: int) -> int:
    prefix_sums = np.cumsum([0, *sizes])
    best = prefix_sums.copy()
    for _ in range(n_shards - 1):
        best = np.array(
            [
                np.maximum(best, end - prefix_sums)[: n + 1].min()
                for n, end in enumerate(prefix_sums)
            ]
        )
    return best[-1]


def shard_sizes(spark, sizes: list[int], n_shards: int, **options) -> list[int]:
    """Return each shard's size after asserting that shard and slot numbers are sequential."""
    df = spark.createDataFrame(
        [(n, size, str(n)) for n, size in enumerate(sizes)], SCHEMA
    )
    result = sorted(assign_shards(df, n_shards, **options).collect())
    shards = [
        list(shard_rows)
        for _, shard_rows in itertools.groupby(result, lambda row: row.shard)
    ]
    for shard_id, shard_rows in enumerate(shards):
        assert [(row.shard, row.slot) for row in shard_rows] == [
            (shard_id, n) for n in range(len(shard_rows))
        ]
    return [sum(row.size for row in shard_rows) for shard_rows in shards]


def test_minimizes_largest_shard_regardless_of_summary_granularity(spark):
    rng = random.Random(3)
    sizes = [int(rng.lognormvariate(5, 1.5)) for _ in range(1_500)]
    actual = shard_sizes(spark, sizes, 9)
    assert len(actual) == 9 and max(actual) == min_max_shard_size(sizes, 9)
    assert shard_sizes(spark, sizes, 9, summary_spans=32) == actual


def test_equal_groups_leave_no_shard_empty(spark):
    assert shard_sizes(spark, [10] * 41, 20) == [30] + [20] * 19


def test_skewed_group_is_isolated_and_other_shards_are_balanced(spark):
    rows = [(n, 10, "hot" if n % 3 == 0 else str(n)) for n in range(900)]
    shards = defaultdict(list)
    for row in assign_shards(spark.createDataFrame(rows, SCHEMA), 7).collect():
        shards[row.shard].append(row)
    assert [len(shards[shard_id]) for shard_id in range(7)] == [300] + [100] * 6
    assert sorted((row.slot, row.doc_id) for row in shards[0]) == list(
        enumerate(range(0, 900, 3))
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rows = [(None, 5, None), (7, None, None), (2, 9, "a"), (2, 9, "a"), (3, 2**40, "b")]
    df = spark.createDataFrame([*rows, (4, -1, "a")], SCHEMA)
    df = df.selectExpr("*", "'x' AS shard", "1 AS index", "2 AS row")
    result = assign_shards(df, 5)
    assert result.columns == [*df.columns, "slot"]
    expected = [(2, 0, 0), (2, 0, 1), (4, 0, 2), (3, 1, 0), (None, 2, 0), (7, 2, 1)]
    assert_rows_equal(result.select("doc_id", "shard", "slot"), expected)


def test_shards_are_written_in_slot_order(spark, tmp_path):
    docs = documents(spark, [(1, "a"), (2, "b"), (3, "c")])
    assignments = spark.createDataFrame(
        [(1, 0, 1), (2, 1, 0), (3, 0, 0)], ["doc_id", "shard", "slot"]
    )
    write_shards(docs, assignments, str(tmp_path / "out"))
    first_shard = spark.read.parquet(str(tmp_path / "out" / "shard=0"))
    assert [row.text for row in first_shard.collect()] == ["c", "a"]


def test_rejects_zero_shards(spark):
    with pytest.raises(ValueError):
        assign_shards(spark.createDataFrame([], SCHEMA), 0)
