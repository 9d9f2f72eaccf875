"""Tests for scratch tables, skew joins and ordering."""

import itertools
import random
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, desc, input_file_name, spark_partition_id, when

from tastemill.plans import ordering
from tastemill.plans.scratch import materialize, scratch_scope, shared_folder
from tastemill.plans.skew import HotKeys, join_lookups, tiled_join
from tastemill.session import FORCE_SKEW_JOIN
from tests.compare import assert_rows_equal

# Without these settings, Spark would broadcast-join the small test data in a single partition.
LARGE_TABLE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
}


@pytest.fixture
def skewed(spark, settings):
    """Return 600 key-value rows, two thirds with key 7, as a DataFrame and a sorted list."""
    settings(LARGE_TABLE_SETTINGS)
    values = random.Random(1).sample(range(-1_000, 1_000), 600)
    rows = [(7 if i % 3 else i % 40, value) for i, value in enumerate(values)]
    return spark.createDataFrame(rows, "key long, value long"), sorted(rows)


def largest_partition_fraction(df) -> float:
    sizes = [n for _, n in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    with scratch_scope(spark):
        file_uri, *_ = materialize(spark.range(3)).inputFiles()
        path = Path(file_uri.removeprefix("file://"))
        assert (
            path.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
            and path.exists()
        )
    assert not path.exists()
    assert Path(spark.conf.get("spark.checkpoint.dir")).exists()


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_materialized_join_splits_hot_key_when_force_skew_join_is_unset(
    spark, settings
):
    settings({**LARGE_TABLE_SETTINGS, FORCE_SKEW_JOIN: False})
    settings({"spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 100})
    settings({"spark.sql.adaptive.advisoryPartitionSizeInBytes": 100})
    spark.conf.unset(FORCE_SKEW_JOIN)
    facts = spark.range(40_000, numPartitions=8).selectExpr(
        "if(id % 9 = 0, id, 7) AS key", "id"
    )
    materialized = materialize(
        facts.join(spark.range(40_000).toDF("key"), "key").distinct()
    )
    assert (
        max(n for _, n in materialized.groupBy(input_file_name()).count().collect())
        < 8_000
    )
    assert spark.conf.get(FORCE_SKEW_JOIN) == "true"


def test_salted_join_distributes_hot_key_and_preserves_rows(
    spark, skewed, lower_limits
):
    facts, rows = skewed
    lower_limits(KEY_ROWS=10)
    lookup = spark.createDataFrame(
        [(key, -key) for key in range(30)], "key long, extra long"
    )
    joined = HotKeys.find(facts, "key").join(facts, lookup, "left")
    assert_rows_equal(
        joined, [(key, value, -key if key < 30 else None) for key, value in rows]
    )
    assert largest_partition_fraction(joined) < 0.35


@pytest.mark.parametrize("hot", ["7", "NULL"])
def test_join_lookups_distributes_hot_key_in_any_column(
    spark, settings, lower_limits, hot
):
    settings(LARGE_TABLE_SETTINGS)
    lower_limits(KEY_ROWS=20)
    facts = spark.range(600).selectExpr(
        "id", "id % 2 AS a", f"if(id % 3 = 0, id, {hot}) AS b"
    )
    lookup_a, lookup_b = (
        spark.range(1, 300).selectExpr(f"id AS {k}", f"-id AS of_{k}") for k in "ab"
    )
    joined = join_lookups(facts, a=lookup_a, b=lookup_b)
    plain_join = facts.join(lookup_a, "a", "left")
    assert_rows_equal(joined, plain_join.join(lookup_b, "b", "left"))
    assert largest_partition_fraction(joined) < 0.35


def test_salted_join_distributes_hot_composite_key(spark, settings, lower_limits):
    lower_limits(KEY_ROWS=100)
    settings(LARGE_TABLE_SETTINGS)
    requests = spark.range(3_000).selectExpr(
        "id", "if(id < 2900, 0, id) AS movie", "7L AS via"
    )
    raters = spark.createDataFrame(
        [(0, 7, 1), (0, 7, 2), (0, 8, 3)], ["movie", "via", "rater"]
    )
    joined = HotKeys.find(requests, "movie").join(requests, raters, also_on=["via"])
    assert_rows_equal(joined.groupBy("rater").count(), [(1, 2_900), (2, 2_900)])
    assert (
        max(n for _, n in joined.groupBy(spark_partition_id()).count().collect())
        < 2_000
    )


def test_tiled_join_distributes_hot_key_and_emits_each_pair_once(skewed, lower_limits):
    left, _ = skewed
    lower_limits(TILE_ROWS=100)
    right = left.withColumnRenamed("value", "other")
    joined = tiled_join(left, right, ["key"])
    expected = left.join(right, "key")
    assert joined.exceptAll(expected).isEmpty() and joined.count() == expected.count()
    assert largest_partition_fraction(joined) < 0.35


def test_row_index_and_running_total_span_partitions(skewed):
    df, rows = skewed
    order_by = ["key", "value"]
    assert_rows_equal(
        ordering.with_row_index(df, order_by, "i"),
        [(*row, i) for i, row in enumerate(rows)],
    )
    totals = itertools.accumulate(value for _, value in rows)
    assert_rows_equal(
        ordering.with_running_total(df, order_by, "value", "total"),
        [(*row, total) for row, total in zip(rows, totals)],
    )


@pytest.mark.parametrize("key_rows", [1_000, 7])
def test_group_positions_and_ordered_lists_are_unaffected_by_splitting(
    skewed, lower_limits, key_rows
):
    df, rows = skewed
    lower_limits(KEY_ROWS=key_rows)
    groups = {
        key: [v for _, v in group]
        for key, group in itertools.groupby(rows, lambda r: r[0])
    }
    assert_rows_equal(
        ordering.with_group_position(df, ["key"], ["value"], "place", "n"),
        [
            (key, v, i, len(values))
            for key, values in groups.items()
            for i, v in enumerate(values, 1)
        ],
    )
    high_value = when(col("value") > 800, col("value"))
    assert_rows_equal(
        ordering.collect_ordered_lists(df, ["key"], ["value"], " ", high=high_value),
        [
            (k, len(vs), " ".join(str(v) for v in vs if v > 800) or None)
            for k, vs in groups.items()
        ],
    )


def test_top_k_above_window_group_limit_splits_hot_groups(
    skewed, settings, lower_limits
):
    expected = ordering.top_k(skewed[0], ["key"], [desc("value")], 30, "rank").collect()
    settings({"spark.sql.optimizer.windowGroupLimitThreshold": 20})
    lower_limits(KEY_ROWS=50)
    assert_rows_equal(
        ordering.top_k(skewed[0], ["key"], [desc("value")], 30, "rank"), expected
    )


def test_top_k_applies_window_group_limit_before_shuffle(skewed, capsys):
    ordering.top_k(skewed[0], ["key"], ["value"], 3, "rank").explain()
    plan = capsys.readouterr().out
    assert plan.index("Exchange") < plan.index(", 3, Partial")
