"""Test approximate aggregations and sampling against exact results."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, expr, lit

from tastemill.errors import DataQualityError
from tastemill.operators.profiling import estimate_heavy_hitters
from tastemill.operators.ratings import draw_holdout_pairs
from tastemill.queries import profiling
from tastemill.queries.sql_parts import MOVIE_GENRES
from tastemill.queries.upkeep import sample_holdout_pairs
from tests.compare import assert_rows_equal, fetch_sql_rows


@pytest.fixture(params=["odd_tables", "medium_tables"])
def tables(request):
    return request.getfixturevalue(request.param)


def test_approx_distinct_raters_by_genre(spark, tables):
    sql = f"""WITH {MOVIE_GENRES} SELECT genre, gender, count(*), count(DISTINCT user_id)::DOUBLE
        FROM star_ratings JOIN viewers USING (user_id) JOIN movie_genres USING (movie_id)
        WHERE gender IN ('F', 'M') GROUP BY ALL"""
    actual = profiling.approx_distinct_raters(spark, tables)
    actual = actual.withColumn("approx_raters", col("approx_raters").cast("double"))
    assert_rows_equal(actual, fetch_sql_rows(tables, sql), tolerance=0.03)


def test_approx_support_quantiles(spark, tables):
    count_sql = "SELECT count(*) FROM (SELECT DISTINCT user_id, movie_id FROM star_ratings) GROUP BY"
    values = {
        "basket_size": fetch_sql_rows(tables, f"{count_sql} user_id"),
        "movie_support": fetch_sql_rows(tables, f"{count_sql} movie_id"),
    }
    rows = profiling.approx_support_quantiles(spark, tables).collect()
    assert len(rows) == 12
    for metric, pct, estimate in rows:
        n_below = sum(value < estimate for (value,) in values[metric])
        n_equal = values[metric].count((estimate,))
        assert (
            n_equal and n_below <= pct / 100 * len(values[metric]) <= n_below + n_equal
        )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    movie_id = expr(
        "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 200 = 1 THEN -2 ELSE id END"
    )
    at_threshold = spark.range(1_508).select(lit(-3).cast("long"))
    ratings = (
        spark.range(300_000).select(movie_id.alias("movie_id")).union(at_threshold)
    )
    actual = dict(estimate_heavy_hitters(ratings).collect())
    assert actual == {
        -1: pytest.approx(100_000, abs=150),
        -3: pytest.approx(1_508, abs=150),
    }


def test_holdout_samples_one_fifth_of_movies_per_user(spark, odd_tables):
    sql = "SELECT DISTINCT user_id, movie_id FROM half_star_ratings WHERE rating BETWEEN 0.5 AND 5"
    pairs = set(fetch_sql_rows(odd_tables, sql))
    counts = Counter(user for user, _ in pairs)
    sampled = defaultdict(list)
    for user, draw_no, movie, n_movies in sorted(
        sample_holdout_pairs(spark, odd_tables).collect()
    ):
        sampled[user].append(movie)
        assert (user, movie) in pairs and (draw_no, n_movies) == (
            len(sampled[user]),
            counts[user],
        )
    assert all(len(set(sampled[user])) == n // 5 for user, n in counts.items())
    assert all(movies == sorted(movies) for movies in sampled.values())


def test_holdout_sampling_is_uniform_and_plan_independent(spark, lower_limits):
    ratings = spark.range(40_000).selectExpr(
        "least(id div 20, 1900) AS user_id", "id AS movie_id"
    )
    sampled = draw_holdout_pairs(ratings).collect()
    counts = Counter(row.movie_id % 20 for row in sampled)
    assert (
        all(n == pytest.approx(400, rel=0.2) for n in counts.values())
        and len(counts) == 20
    )
    lower_limits(KEY_ROWS=100)
    assert_rows_equal(
        draw_holdout_pairs(ratings.union(ratings).repartition(3)), sampled
    )


def test_strict_audit_raises_only_on_violations(spark, odd_tables, empty_tables):
    with pytest.raises(DataQualityError, match="null_rating.*unknown_movie"):
        profiling.rating_integrity_audit(spark, odd_tables, strict=True)
    assert (
        profiling.rating_integrity_audit(spark, empty_tables, strict=True).count() == 2
    )
