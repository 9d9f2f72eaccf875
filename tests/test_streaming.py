"""Test streaming jobs and incremental tables across multiple batches with injected failures."""

import datetime
import functools
import random

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col

from tastemill.functions.dates import received_day
from tastemill.jobs.upkeep import MovieMeanStore, RatingStore
from tastemill.operators.prediction.factors import FactorSettings
from tastemill.queries import streams, upkeep
from tastemill.sources.incremental import IncrementalTable
from tastemill.sources.lines import stream_lines
from tastemill.sources.tables import load_table, stream_table, table_path
from tastemill.streaming import means
from tastemill.streaming.centroids import SpeciesCentroids
from tastemill.streaming.factors import FactorRefresh
from tastemill.streaming.ingest import RatingsIngest
from tastemill.streaming.pairs import CoRatingEdges, FrequentPairs
from tests import brute
from tests.compare import assert_matches_sql, assert_rows_equal, fetch_sql_rows
from tests.files import write_lines

FEED = "rating_feed"
JOBS = {
    means.MovieGenderMeans: (FEED, ["viewers"], streams.STREAM_MOVIE_GENDER_MEANS_SQL),
    means.CurrentMovieMeans: (FEED, [], streams.STREAM_CURRENT_RATINGS_SQL),
    means.DailyMovieRatings: (FEED, [], streams.STREAM_DAILY_MOVIE_RATINGS_SQL),
    means.PredictionMonitor: (
        FEED,
        ["star_ratings"],
        streams.STREAM_PREDICTION_ERRORS_SQL,
    ),
    FrequentPairs: (FEED, [], streams.STREAM_FREQUENT_PAIRS_SQL),
    CoRatingEdges: ("half_star_ratings", [], streams.STREAM_CO_RATING_EDGES_SQL),
    SpeciesCentroids: ("specimens", [], streams.STREAM_SPECIES_CENTROIDS_SQL),
}


class Stopped(Exception):
    """A simulated job failure."""


def fail_after_next_write(monkeypatch) -> None:
    """Inject a failure right after the next table write, before anything else is persisted."""
    original_write = IncrementalTable.write

    def write_then_fail(table, batch_id, df):
        monkeypatch.undo()
        original_write(table, batch_id, df)
        raise Stopped

    monkeypatch.setattr(IncrementalTable, "write", write_then_fail)


def run_with_restart(spark, make_job, tables, source, folder, monkeypatch):
    """Stream a table as three files, failing the job on the second and then restarting it."""
    rows = pq.read_table(table_path(tables, source))
    folder.mkdir()

    def stage_and_stream(part):
        pq.write_table(
            rows.take(np.arange(part, len(rows), 3)), folder / f"{part}.parquet"
        )
        return stream_table(spark, str(folder), source, files_per_batch=1)

    make_job().start(stage_and_stream(2)).awaitTermination()
    job = make_job()
    fail_after_next_write(monkeypatch)
    with pytest.raises(StreamingQueryException, match="Stopped"):
        job.catch_up(stage_and_stream(0))
    job = make_job()
    job.start(stage_and_stream(1)).awaitTermination()
    return job


@pytest.mark.parametrize("job_type", JOBS)
def test_result_after_restart(
    spark, odd_tables, tmp_path, monkeypatch, lower_limits, job_type
):
    lower_limits(BASKET_ITEMS=7, CROWD_SIZE=20)
    source, side_inputs, sql = JOBS[job_type]
    args = [
        str(tmp_path / "store"),
        *[load_table(spark, odd_tables, name) for name in side_inputs],
    ]
    job = run_with_restart(
        spark,
        lambda: job_type(spark, *args),
        odd_tables,
        source,
        tmp_path / "in",
        monkeypatch,
    )
    assert assert_matches_sql(job.result(), odd_tables, sql) > 0


@pytest.mark.parametrize("job_type", [means.CurrentMovieMeans, FrequentPairs])
def test_compaction_preserves_running_stream_result(
    spark, odd_tables, tmp_path, monkeypatch, job_type
):
    make_compacting_table = functools.partial(IncrementalTable, compact_every=1)
    for module in ("tastemill.streaming.job", "tastemill.jobs.upkeep"):
        monkeypatch.setattr(f"{module}.IncrementalTable", make_compacting_table)
    rows = pq.read_table(table_path(odd_tables, FEED))
    folder = tmp_path / "in"
    folder.mkdir()
    for part in range(4):
        pq.write_table(
            rows.take(np.arange(part, len(rows), 4)), folder / f"{part}.parquet"
        )

    job = job_type(spark, str(tmp_path / "store"))
    query = job.start(
        stream_table(spark, str(folder), FEED, files_per_batch=1), every="0 seconds"
    )
    query.processAllAvailable()
    query.stop()
    assert list(tmp_path.glob("store/*/snapshot-*"))
    assert_matches_sql(job.result(), odd_tables, JOBS[job_type][-1])


def test_ratings_with_invalid_timestamps_are_quarantined_once(
    spark, odd_tables, tmp_path
):
    job = means.DailyMovieRatings(spark, str(tmp_path))
    job.catch_up(stream_table(spark, table_path(odd_tables, FEED), FEED))
    sql = """SELECT DISTINCT event_id FROM rating_feed
        WHERE kind = 'rate' AND rating BETWEEN 1 AND 5
        AND (rated_at IS NULL OR rated_at NOT BETWEEN 0 AND 4102444799)"""
    assert_rows_equal(
        job.quarantine.read().select("event_id"), fetch_sql_rows(odd_tables, sql)
    )


def test_landed_files_are_ingested_exactly_once(spark, tmp_path, monkeypatch):
    landing_dir = tmp_path / "landing"
    job = RatingsIngest(spark, str(tmp_path / "store"))
    write_lines(landing_dir / "a.dat", ["1::2::3::4", "1::2::3::4\r", "", "1::2::9::4"])
    job.catch_up(stream_lines(spark, str(landing_dir)))
    write_lines(landing_dir / "later" / "b.dat", ["5::6::1::x"])
    fail_after_next_write(monkeypatch)
    with pytest.raises(StreamingQueryException):
        job.catch_up(stream_lines(spark, str(landing_dir)))

    file_stats = job.catch_up(stream_lines(spark, str(landing_dir))).collect()
    assert_rows_equal(
        [(n.split("/")[-1], *s) for n, *s in file_stats],
        [("a.dat", 2, 2, 6), ("b.dat", 1, 0, 1)],
    )
    assert_rows_equal(job.ratings.read(), [(1, 2, 3, 4), (1, 2, 3, 4), (5, 6, 1, None)])
    assert_rows_equal(
        job.quarantine.read().drop("file_name"),
        [("", "blank"), ("1::2::9::4", "bad_rating")],
    )


def test_model_refresh_reduces_error_on_updated_ratings(
    spark, odd_tables, tmp_path, monkeypatch
):
    history = load_table(spark, odd_tables, "star_ratings")

    def make_job():
        return FactorRefresh(spark, str(tmp_path / "store"), history)

    old_model = make_job().model()
    job = run_with_restart(
        spark, make_job, odd_tables, FEED, tmp_path / "in", monkeypatch
    )
    current_ratings = job.standing.ratings()
    assert_matches_sql(current_ratings, odd_tables, upkeep.MERGE_FEED_INTO_RATINGS_SQL)
    before, after = (
        model.score(current_ratings)
        .selectExpr("avg(pow(score - rating, 2))", "count_if(score IS NULL)")
        .first()
        for model in (old_model, job.model())
    )
    assert after[0] < before[0] and after[1] == 0 < before[1]


def test_lookup_based_refresh_matches_refit_on_all_ratings(
    spark, odd_tables, tmp_path, lower_limits
):
    lower_limits(LOOKUP_SCAN_BYTES=0)
    history = load_table(spark, odd_tables, "star_ratings")
    settings = FactorSettings(iterations=1)
    job = FactorRefresh(spark, str(tmp_path), history, settings)
    old_model = job.model()
    job.commit(load_table(spark, odd_tables, FEED).filter("event_id < 12"), 0)
    new_model = job.model()
    changes = job.standing.table.read_batch(1)
    for entity, fixed_model in (("user", old_model), ("movie", new_model)):
        key = f"{entity}_id"
        refitted = fixed_model.refit(entity, job.standing.ratings()).join(
            changes, key, "left_semi"
        )
        unchanged = old_model.side(entity).join(changes, key, "left_anti")
        assert not refitted.isEmpty() and not unchanged.isEmpty()
        expected = new_model.in_columns(refitted.union(unchanged))
        assert_rows_equal(new_model.in_columns(new_model.side(entity)), expected, 1e-7)


def test_merge_is_idempotent_and_order_independent(spark, odd_tables, tmp_path):
    store = RatingStore(spark, str(tmp_path))
    feed = load_table(spark, odd_tables, FEED)
    store.initialize(load_table(spark, odd_tables, "star_ratings"))
    for batch_filter in (
        "event_id >= 250",
        "event_id < 100",
        "event_id < 300",
        "event_id < 100",
    ):
        store.merge(feed.filter(batch_filter))
    assert_matches_sql(store.ratings(), odd_tables, upkeep.MERGE_FEED_INTO_RATINGS_SQL)


def test_refresh_counts_each_day_exactly_once(spark, odd_tables, tmp_path, monkeypatch):
    store = MovieMeanStore(spark, str(tmp_path))
    feed = load_table(spark, odd_tables, FEED)
    store.initialize(load_table(spark, odd_tables, "star_ratings"))
    store.refresh(feed, through=datetime.date(2025, 1, 1))
    assert store.means().selectExpr("max(last_day)").first()[0] == datetime.date(
        2025, 1, 1
    )
    fail_after_next_write(monkeypatch)
    with pytest.raises(Stopped):
        store.refresh(feed, through=datetime.date(2025, 1, 2))
    for _ in range(2):
        store.refresh(feed, through=datetime.date.max)
    assert_matches_sql(store.means(), odd_tables, upkeep.REFRESH_MOVIE_MEANS_SQL)


def test_day_split_across_batches_is_fully_counted(spark, odd_tables, tmp_path):
    store = MovieMeanStore(spark, str(tmp_path))
    feed = load_table(spark, odd_tables, FEED)
    store.initialize(load_table(spark, odd_tables, "star_ratings"))
    cutoff = datetime.date(2025, 1, 1)
    store.refresh(
        feed.filter((received_day() <= cutoff) | (col("event_id") % 2 == 0)), cutoff
    )
    store.refresh(feed, datetime.date.max)
    assert_matches_sql(store.means(), odd_tables, upkeep.REFRESH_MOVIE_MEANS_SQL)


def test_stored_supports_match_brute_force_after_each_batch(
    spark, tmp_path, lower_limits
):
    lower_limits(BASKET_ITEMS=3)
    rng = random.Random(4)
    rows = [
        (user, movie)
        for user in range(24)
        for movie in rng.sample(range(12), user % 8 + 1)
    ]
    rng.shuffle(rows)
    job = FrequentPairs(spark, str(tmp_path), min_support=2)
    for batch_id, end in enumerate(range(36, len(rows) + 1, 36)):
        job.commit(
            spark.createDataFrame(rows[end - 36 : end], ["user_id", "movie_id"]),
            batch_id,
        )
        baskets = [
            {movie for rater, movie in rows[:end] if rater == user}
            for user in range(24)
        ]
        frequent = brute.frequent_itemsets(baskets, 2)
        assert_rows_equal(
            job.supports.read(), [(*s, n) for s, n in frequent.items() if len(s) == 2]
        )


def test_small_lookup_avoids_full_scan(spark, tmp_path, settings, lower_limits):
    lower_limits(LOOKUP_SCAN_BYTES=0)
    settings({"spark.sql.adaptive.enabled": False})
    table = IncrementalTable(spark, str(tmp_path), "key bigint, value bigint", ["key"])
    values = spark.range(0, 10**6, 1, 2).toDF("value")
    table.write(0, values.withColumn("key", col("value") * 7_919 % 10**6))
    matches = table.lookup(spark.range(0, 10**6, 50_000).toDF("key"))
    assert len(matches.collect()) == 20
    scan = matches._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert 0 < scan.metrics().apply("numOutputRows").value() < 100_000


def test_large_lookup_avoids_shuffle_and_full_scan(
    spark, tmp_path, settings, lower_limits
):
    lower_limits(LOOKUP_SCAN_BYTES=0)
    settings(
        {
            "spark.sql.adaptive.enabled": False,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
    )
    table = IncrementalTable(spark, str(tmp_path), "key bigint, value bigint")
    table.write(
        0, spark.range(0, 10**6, 1, 2).selectExpr("id * 7919 % 1000000 key", "id value")
    )
    matches = table.lookup(
        spark.range(10**6).filter("id % 100000 < 1000 AND id % 2 = 0").toDF("key")
    )
    assert len(matches.collect()) == 5_000
    plan = matches._jdf.queryExecution().executedPlan()
    assert "Exchange hashpartitioning" not in plan.toString()
    assert (
        plan.collectLeaves().head().metrics().apply("numOutputRows").value() < 100_000
    )


def test_hot_key_rating_loads_only_candidate_neighbors(
    spark, tmp_path, monkeypatch, lower_limits
):
    lower_limits(LOOKUP_SCAN_BYTES=0)
    rows = [
        (user, movie)
        for user in range(2_000)
        for movie in (0, user + 1, user + 2, user + 3)
    ]
    rows.remove((7, 0))
    job = CoRatingEdges(spark, str(tmp_path))
    row_counts = []
    lookup = IncrementalTable.lookup
    job.commit(spark.createDataFrame(rows, ["user_id", "movie_id"]), 0)

    def lookup_spy(*args, **kwargs):
        matches = lookup(*args, **kwargs)
        row_counts.append(matches.count())
        return matches

    monkeypatch.setattr(IncrementalTable, "lookup", lookup_spy)
    job.commit(spark.createDataFrame([(7, 0)], ["user_id", "movie_id"]), 1)
    assert_rows_equal(job.edges.read_batch(1), [(6, 7), (7, 8)])
    assert sum(row_counts) < 40
