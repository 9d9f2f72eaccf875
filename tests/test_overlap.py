"""Test set overlap joins against Python set intersection."""

import itertools
import random

import pytest
from pyspark.sql.functions import array, col, explode, expr, lit

from tastemill.operators import overlap
from tastemill.operators.overlap import find_overlapping_pairs
from tastemill.operators.similarity import find_near_duplicate_sets
from tastemill.plans.scratch import materialize
from tests.compare import assert_rows_equal


def make_sets_df(spark, sets):
    rows = [
        (set_id, element, value)
        for set_id, elements in sets.items()
        for element, value in elements.items()
    ]
    return materialize(
        spark.createDataFrame(rows, "set_id long, element long, value long")
    )


@pytest.mark.parametrize(
    ("min_shared", "crowd_size", "focus"),
    [
        (1, 5, None),
        (2, 100, None),
        (2, 1, None),
        (3, 12, None),
        (6, 8, None),
        (3, 8, {-5, 3, 20}),
    ],
)
@pytest.mark.parametrize("withhold", [True, False])
def test_overlapping_pairs_and_sums_are_exact(
    spark, lower_limits, monkeypatch, min_shared, crowd_size, focus, withhold
):
    monkeypatch.setattr(overlap, "_withholding_pays", lambda *_: withhold)
    lower_limits(CROWD_SIZE=crowd_size, TILE_ROWS=9)
    rng = random.Random(min_shared)
    sets = {
        set_id: {
            e: rng.randrange(9)
            for e in range(25)
            if set_id == 3 or rng.random() < 2 / (e + 2)
        }
        for set_id in range(-5, 35)
    }
    actual = find_overlapping_pairs(
        make_sets_df(spark, sets),
        min_shared,
        lambda x, y: {"gap": x - 10 * y},
        focus and spark.createDataFrame([(set_id,) for set_id in focus], "set_id long"),
    )
    expected = [
        (a, b, len(shared), sum(sets[a][e] - 10 * sets[b][e] for e in shared))
        for a, b in itertools.combinations(sets, 2)
        if len(shared := sets[a].keys() & sets[b].keys()) >= min_shared
        if not focus or focus & {a, b}
    ]
    assert expected
    assert_rows_equal(actual, expected)


def test_dense_sets_are_joined_in_tiles(spark, lower_limits):
    lower_limits(CROWD_SIZE=5, TILE_ROWS=8)
    sets = {
        set_id: dict.fromkeys(range(set_id, set_id + 40), 0) for set_id in range(42)
    }
    expected = [
        (a, b, 40 - (b - a)) for a, b in itertools.combinations(sets, 2) if b - a <= 38
    ]
    assert_rows_equal(find_overlapping_pairs(make_sets_df(spark, sets), 2), expected)


def test_two_elements_shared_by_all_sets_do_not_cause_quadratic_join(spark):
    """Joining on the two shared elements would produce 2 * 10**10 rows."""
    elements = array(lit(-1), lit(-2), expr("id div 2"))
    sets = spark.range(150_000).select(
        col("id").alias("set_id"), explode(elements).alias("element")
    )
    assert find_overlapping_pairs(materialize(sets), 3).count() == 75_000


def test_near_duplicate_search_has_no_false_positives_and_high_recall(spark):
    rng = random.Random(0)
    sets = {
        set_id: dict.fromkeys(
            [
                -1,
                *rng.sample(
                    range(set_id // 6 * 9, set_id // 6 * 9 + 9), rng.randint(1, 8)
                ),
            ],
            0,
        )
        for set_id in range(300)
    }
    expected = {
        (a, b, n_shared, n_shared / len(sets[a] | sets[b]))
        for a, b in itertools.combinations(sets, 2)
        if (n_shared := len(sets[a].keys() & sets[b].keys())) >= 3
        if n_shared / len(sets[a] | sets[b]) >= 0.6
    }
    actual = set(
        map(
            tuple,
            find_near_duplicate_sets(make_sets_df(spark, sets).drop("value")).collect(),
        )
    )
    assert (
        len(expected) > 80
        and actual <= expected
        and len(actual) >= 0.97 * len(expected)
    )
