"""Bucketed table snapshots: lookup scan and shuffle volume, and interrupted writes."""

import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from tastemill.sources import filesystem
from tastemill.sources.incremental import IncrementalTable
from tastemill.streaming.pairs import CoRatingEdges
from tests.compare import assert_rows_equal

N_ROWS = 300_000


def sum_plan_metric(df: DataFrame, node_name: str, metric: str) -> int:
    """Sum a metric over plan nodes matching a name prefix. The plan must have run with AQE off."""
    nodes = [df._jdf.queryExecution().executedPlan()]
    total = 0
    for node in nodes:
        nodes += [node.children().apply(n) for n in range(node.children().size())]
        if node.nodeName().startswith(node_name):
            total += node.metrics().apply(metric).value()
    return total


@pytest.fixture
def raters(spark, tmp_path, settings, lower_limits) -> IncrementalTable:
    """Create a table with a skewed initial load (one third for movie 0) and one small batch."""
    lower_limits(LOOKUP_SCAN_BYTES=0, BUCKET_BYTES=50_000, KEY_ROWS=20_000)
    settings(
        {
            "spark.sql.adaptive.enabled": False,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
    )
    table = IncrementalTable(
        spark, str(tmp_path / "it's here"), "movie_id bigint, user_id bigint"
    )
    table.write(
        0,
        spark.range(N_ROWS).selectExpr("if(id % 3 = 0, 0, id) movie_id", "id user_id"),
    )
    table.write(1, spark.createDataFrame([(1, -1), (None, -2)], table.schema))
    return table


def test_lookup_above_broadcast_limit_shuffles_keys_not_table(
    spark, raters, lower_limits
):
    lower_limits(BROADCAST_BYTES=0)
    result = raters.lookup(spark.range(1, N_ROWS, 60).selectExpr("int(id) AS movie_id"))
    assert_rows_equal(
        result.collect(), [(1, -1), *[(n, n) for n in range(1, N_ROWS, 60)]]
    )
    assert (
        0 < sum_plan_metric(result, "Exchange", "shuffleRecordsWritten") < N_ROWS // 10
    )
    assert raters.lookup(spark.range(2).toDF("movie_id")).count() == N_ROWS // 3 + 2
    assert not [table for table in spark.catalog.listTables() if not table.isTemporary]


def test_small_lookup_prunes_files_and_hot_key_does_not_skew_buckets(
    spark, raters, tmp_path
):
    result = raters.lookup(
        spark.range(1, N_ROWS, 150_000).selectExpr("int(id) AS movie_id")
    )
    assert_rows_equal(result.collect(), [(1, -1), (1, 1), (150_001, 150_001)])
    sizes = [
        pq.read_metadata(file).num_rows
        for file in tmp_path.glob("*/snapshot-*/*/*.parquet")
    ]
    assert sum(sizes) == N_ROWS and max(sizes) < 20_000
    assert sum_plan_metric(result, "Scan", "numFiles") < len(sizes) / 2
    assert raters.lookup(spark.range(0).toDF("movie_id")).isEmpty()


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_upserts_match_reference_dict_after_interrupted_compaction(
    spark, tmp_path, monkeypatch, lower_limits, broadcast_bytes
):
    lower_limits(LOOKUP_SCAN_BYTES=0, BUCKET_BYTES=700, KEY_ROWS=40)
    lower_limits(BROADCAST_BYTES=broadcast_bytes)
    table = IncrementalTable(
        spark, str(tmp_path), "a string, b int, value int", ["a", "b"]
    )
    rng, states = random.Random(0), [{}]
    for batch in range(3):
        keys = {(rng.choice("xxxxyzuv"), rng.randrange(99)) for _ in range(150)}
        batch_df = spark.createDataFrame(
            [(*key, batch) for key in keys], table.schema
        ).coalesce(1)
        if batch == 1:
            monkeypatch.setattr(filesystem, "touch", lambda *_: 1 / 0)
            with pytest.raises(ZeroDivisionError):
                table.write(batch, batch_df)
            monkeypatch.undo()
            lower_limits(BUCKET_BYTES=400)
        assert table.write(batch, batch_df)
        states.append(states[-1] | dict.fromkeys(keys, batch))

    lookup_keys = [(a, b) for a in "xyw" for b in range(0, 99, 3)]
    keys_df = spark.createDataFrame(lookup_keys, "a string, b int")
    for before in (1, 3):
        expected = [
            (*key, states[before][key]) for key in lookup_keys if key in states[before]
        ]
        assert_rows_equal(table.lookup(keys_df, before), expected)
    assert_rows_equal(
        table.read(), [(*key, value) for key, value in states[-1].items()]
    )


def test_edge_stream_runs_with_only_bucketed_lookups(spark, tmp_path, lower_limits):
    lower_limits(LOOKUP_SCAN_BYTES=0, BUCKET_BYTES=2_000, BROADCAST_BYTES=0)
    rng = random.Random(1)
    movies = [{0, *rng.sample(range(1, 15), 4)} for _ in range(40)]
    ratings = [
        (user, movie) for user, history in enumerate(movies) for movie in history
    ]
    rng.shuffle(ratings)
    job = CoRatingEdges(spark, str(tmp_path))
    for batch in range(2):
        job.commit(
            spark.createDataFrame(ratings[batch::2], ["user_id", "movie_id"]), batch
        )
    expected = [
        (a, b) for b in range(40) for a in range(b) if len(movies[a] & movies[b]) >= 3
    ]
    assert_rows_equal(job.result(), expected)
    assert list(tmp_path.glob("by_user/snapshot-*/bucketed/*.parquet"))
