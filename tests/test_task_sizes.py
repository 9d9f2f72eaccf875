"""Test that stages holding rows in memory scale by adding tasks while task size stays bounded."""

import uuid
from collections.abc import Callable

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr, lit, nullif

from tastemill.operators.itemsets import baskets, masks
from tastemill.operators.overlap import find_overlapping_pairs
from tastemill.plans.limits import TASK_BYTES
from tastemill.plans.scratch import materialize
from tastemill.sources import filesystem
from tastemill.sources.tables import table_path
from tests.compare import assert_matches_sql, assert_rows_equal
from tests.test_queries import QUERIES, SQL

N_TASKS = 13

GROUPING_QUERIES = [
    "frequent_sets_by_segment",
    "viewer_baskets",
    "association_rules",
    "closed_movie_sets",
    "frequent_movie_sets",
    "chunk_candidate_sets",
    "two_pass_movie_sets",
    "genre_demographic_means",
    "surprising_movie_sets",
    "itemset_report",
    "rule_based_suggestions",
    "rating_matrix_summary",
]


def get_stage_task_counts(
    spark, job_group: str, action: Callable[[], object]
) -> set[int]:
    """Run `action` and return the distinct task counts of the stages it triggers."""
    spark.sparkContext.setJobGroup(job_group, job_group)
    action()
    tracker = spark.sparkContext.statusTracker()
    jobs = filter(None, map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group)))
    stages = [
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    ]
    return {stage.numTasks for stage in stages if stage}


def max_partition_rows(df: DataFrame, partition_expr: str) -> int:
    return df.groupBy(expr(partition_expr)).count().agg(F.max("count")).first()[0]


def has_size_based_stage(input_df: DataFrame, action: Callable[[], object]) -> bool:
    """Return whether `action` runs a stage with one task per `TASK_BYTES` of `input_df`'s files."""
    spark = input_df.sparkSession
    n_bytes = sum(filesystem.size(spark, path) for path in input_df.inputFiles())
    n_tasks = max(
        -(-n_bytes // TASK_BYTES.of(input_df)), spark.sparkContext.defaultParallelism
    )
    return n_tasks in get_stage_task_counts(spark, uuid.uuid4().hex, action)


@pytest.fixture
def many_baskets(spark, settings) -> DataFrame:
    """Build 5,000 four-item baskets from input in which every row is duplicated."""
    settings({"spark.tastemill.taskBytes": 10_000})
    df = spark.range(40_000).selectExpr(
        "id % 5000 AS user", "xxhash64(id % 20000) AS movie"
    )
    return baskets.make_baskets(materialize(df), "user", "movie")


@pytest.mark.parametrize("name", GROUPING_QUERIES)
def test_rating_aggregation_uses_size_based_partitioning(
    spark, small_tables, settings, side_by_side, name
):
    table_sizes = [
        filesystem.size(spark, table_path(small_tables, table))
        for table in ("star_ratings", "viewers", "movies")
    ]
    task_bytes = table_sizes[0] // N_TASKS + 1
    settings({"spark.tastemill.taskBytes": task_bytes})
    expected_counts = {
        -(-sum(table_sizes[:n_tables]) // task_bytes) for n_tables in (1, 2, 3)
    }

    def check(name):
        def run_query():
            assert_matches_sql(
                QUERIES[name](spark, small_tables), small_tables, SQL[name]
            )

        assert (
            get_stage_task_counts(spark, f"task sizes of {name}", run_query)
            & expected_counts
        )

    side_by_side(check, name)


def test_make_baskets_bounds_partition_size(many_baskets):
    assert many_baskets.count() == 20_000
    assert max_partition_rows(many_baskets, "input_file_name()") < 1_000


def test_format_baskets_bounds_partition_size(many_baskets):
    formatted = materialize(baskets.format_baskets(many_baskets, 1))
    assert formatted.filter("n_items = 4 AND items = frequent").count() == 5_000
    assert max_partition_rows(formatted, "input_file_name()") < 500


def test_count_baskets_uses_size_based_partitioning(many_baskets):
    def check_count():
        assert baskets.count_baskets(many_baskets) == 5_000

    assert has_size_based_stage(many_baskets, check_count)


def test_compute_item_supports_uses_size_based_partitioning(spark, lower_limits):
    """Item 0 appears in every basket; every other item appears in two."""
    lower_limits(TASK_BYTES=4_000)
    item_expr = "if(id < 10000, 0, id % 5000 + 1) AS item"
    df = materialize(spark.range(20_000).selectExpr("id % 10000 AS basket", item_expr))
    expected = [(0, 10_000), *[(item + 1, 2) for item in range(5_000)]]
    assert has_size_based_stage(
        df, lambda: assert_rows_equal(baskets.compute_item_supports(df), expected)
    )


def test_count_baskets_by_segment_uses_size_based_partitioning(many_baskets):
    """Every basket belongs to two segments, and null basket IDs are not counted."""
    segmented = many_baskets.withColumn("segment", explode(array(lit(0), lit(None))))
    df = segmented.withColumn("basket", nullif("basket", lit(7)))
    counts = baskets.count_baskets_by_segment(df, ["segment"])
    expected = [(0, 4_999), (None, 4_999)]
    assert has_size_based_stage(
        many_baskets, lambda: assert_rows_equal(counts, expected)
    )


def test_project_bitmasks_bounds_partition_size(spark, lower_limits, monkeypatch):
    """Basket n contains the set bit positions of n, so every bitmask is unique."""
    lower_limits(TASK_BYTES=1_000)
    bits = spark.range(4_096).selectExpr(
        "id AS basket", "explode(sequence(0, 11)) AS item"
    )
    rows = materialize(bits.filter("bit_get(basket, item) = 1"))
    items = materialize(
        baskets.compute_item_supports(rows).withColumn("min_support", lit(1_024))
    )
    max_partition_sizes = []
    original_by_bit = masks._by_bit

    def by_bit_spy(df, position_col):
        if position_col == "at":
            max_partition_sizes.append(max_partition_rows(df, "spark_partition_id()"))
        return original_by_bit(df, position_col)

    monkeypatch.setattr(masks, "_by_bit", by_bit_spy)
    pairs = masks.project_bitmasks(rows, items, [], whole=False).withColumn(
        "next", explode("tail")
    )
    supports = pairs.groupBy(col("prefix")[0], "next").sum("weight")
    assert_rows_equal(supports, [(a, b, 1_024) for b in range(12) for a in range(b)])
    assert max(max_partition_sizes) < 500


@pytest.mark.parametrize(
    "crowd_size, min_shared",
    [(300, 2), (1, 1), (1, 2)],
    ids=["plain", "tiled", "withheld"],
)
def test_pair_generation_uses_size_based_partitioning(
    spark, lower_limits, crowd_size, min_shared
):
    """Each even-numbered set shares both elements with the next set and overlaps no other set."""
    lower_limits(TASK_BYTES=1_000, CROWD_SIZE=crowd_size)
    df = spark.range(4_000).selectExpr(
        "id div 2 AS set_id", "id div 4 * 2 + id % 2 AS element"
    )
    sets = materialize(df)
    expected = [(a, a + 1, 2) for a in range(0, 2_000, 2)]
    assert has_size_based_stage(
        sets,
        lambda: assert_rows_equal(find_overlapping_pairs(sets, min_shared), expected),
    )
