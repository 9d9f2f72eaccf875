"""Test that the ratings-viewers join scales by adding tasks while task size stays bounded."""

import pytest
from pyspark.sql.functions import col

from tastemill.jobs import itemsets
from tastemill.operators.means import with_gender
from tastemill.plans.scratch import materialize
from tests.compare import assert_rows_equal
from tests.test_queries import QUERIES
from tests.test_task_sizes import max_partition_rows

BASKET_QUERIES = [
    "association_rules",
    "closed_movie_sets",
    "frequent_movie_sets",
    "chunk_candidate_sets",
    "two_pass_movie_sets",
    "surprising_movie_sets",
    "itemset_report",
    "rule_based_suggestions",
]


def test_skewed_ratings_join_bounds_partition_size(spark, settings, lower_limits):
    """User 0 has a third of the rows, user 2 is duplicated, and some join keys are null."""
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    lower_limits(TASK_BYTES=10_000, KEY_ROWS=300)
    user_expr = (
        "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 50 != 1 THEN id % 5000 END AS user_id"
    )
    ratings = materialize(
        spark.range(30_000).selectExpr(user_expr, "xxhash64(id) AS movie_id")
    )
    ids = spark.range(4_900).union(spark.range(2, 3))
    viewers = materialize(
        ids.selectExpr("id AS user_id", "if(id % 9 = 1, 'F', 'M') AS gender")
    )

    joined = materialize(with_gender(ratings, viewers, ["M"]))
    assert_rows_equal(
        joined, ratings.join(viewers, "user_id").filter(col("gender") == "M")
    )
    assert max_partition_rows(joined, "input_file_name()") < 2_500


@pytest.mark.parametrize("name", BASKET_QUERIES)
def test_basket_join_partition_count_scales_with_input_size(
    spark, small_tables, lower_limits, monkeypatch, name
):
    def abort_with_partition_count(df, *_):
        raise InterruptedError(df.rdd.getNumPartitions())

    lower_limits(TASK_BYTES=2_000)
    monkeypatch.setattr(itemsets, "make_baskets", abort_with_partition_count)
    with pytest.raises(InterruptedError) as exc_info:
        QUERIES[name](spark, small_tables)
    assert exc_info.value.args[0] > 12
