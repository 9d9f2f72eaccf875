"""Check that block-based neighbor search is exact without joining to generate user pairs."""

import random

import pytest

from tastemill.kernels.neighbors import SelectionRule
from tastemill.operators import overlap
from tastemill.operators.prediction import neighborhoods
from tastemill.queries.inputs import load_holdout
from tests.compare import assert_matches_sql, assert_rows_equal
from tests.odd_tables import write_tables
from tests.test_queries import QUERIES, SQL

NEIGHBOR_QUERIES = [
    "top_neighbors",
    "legacy_neighbor_predictions",
    "movie_based_predictions",
]

# Three movies count as popular. Two users exceed the block limit; one also exceeds the task limit.
SMALL_BLOCK_LIMITS = {"CROWD_SIZE": 30, "BLOCK_MEETINGS": 350, "KEY_ROWS": 60}


def write_community_tables(folder) -> str:
    """Write ten years of synthetic ratings: six communities of 15 users, who also rate some of
    three shared movies and one random movie, plus two users who rate across all communities.
    """
    rng = random.Random(0)
    histories = {90: range(63), 91: [*range(0, 60, 3), *range(1, 60, 3), 60, 61, 62]}
    for user in range(90):
        community_movies = rng.sample(
            range(user % 6 * 10, user % 6 * 10 + 10), rng.randint(0, 8)
        )
        shared_movies = [movie for movie in (60, 61, 62) if rng.random() < 0.5]
        histories[user] = {*community_movies, *shared_movies, rng.randrange(60)}
    rows = [
        (
            (user - 40) << 33,
            movie - 30,
            rng.randint(1, 10) / 2,
            rng.randrange(315_000_000),
        )
        for user, movies in histories.items()
        for movie in movies
    ]
    pairs = [row[:2] for row in rng.sample(rows, 90)]
    return write_tables(folder, {"half_star_ratings": rows, "holdout_pairs": pairs})


def forbid_co_occurrence_joins(monkeypatch) -> None:
    def fail_if_called(*_):
        raise AssertionError("every two raters of a movie are joined")

    for module in (overlap, neighborhoods):
        monkeypatch.setattr(module, "co_occurrences", fail_if_called)


@pytest.mark.parametrize("name", NEIGHBOR_QUERIES)
def test_long_tail_raters_are_paired_within_tasks(
    spark, tmp_path, monkeypatch, side_by_side, name
):
    folder = write_community_tables(tmp_path)
    forbid_co_occurrence_joins(monkeypatch)

    def check(name):
        assert assert_matches_sql(QUERIES[name](spark, folder), folder, SQL[name]) >= 90

    side_by_side(check, name)


@pytest.mark.parametrize("name", NEIGHBOR_QUERIES)
def test_oversized_users_fall_back_to_joins(
    spark, tmp_path, lower_limits, side_by_side, name
):
    folder = write_community_tables(tmp_path)
    lower_limits(**SMALL_BLOCK_LIMITS)

    def check(name):
        assert assert_matches_sql(QUERIES[name](spark, folder), folder, SQL[name]) >= 90

    side_by_side(check, name)


def test_only_oversized_users_are_excluded_from_blocks(spark, tmp_path, lower_limits):
    lower_limits(**SMALL_BLOCK_LIMITS)
    holdout = load_holdout(spark, write_community_tables(tmp_path))
    audience = neighborhoods.Audience(holdout.train, holdout.pairs)
    assert audience.popular.select("movie_id").distinct().count() == 3
    assert audience.circles.n_blocks > 4
    assert {row.user_id >> 33 for row in audience.circles.oversized.collect()} == {
        50,
        51,
    }


def test_user_with_only_popular_movies_gets_neighbors_for_long_tail_target(
    spark, lower_limits
):
    lower_limits(CROWD_SIZE=2)
    rows = "(1, 7, 4D), (2, 7, 3D), (3, 7, 2D), (2, 8, 5D), (4, 8, 1D)"
    train = spark.sql(f"VALUES {rows} AS t (user_id, movie_id, rating)")
    audience = neighborhoods.Audience(
        train, spark.sql("SELECT 1 AS user_id, 8 AS movie_id")
    )
    candidates = audience.circles.shortlists(SelectionRule(5))
    assert_rows_equal(
        candidates.select("user_id", "movie_id", "neighbor_id"), [(1, 8, 2)]
    )
