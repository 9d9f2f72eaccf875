"""Test itemset mining on bitmask-encoded baskets against brute-force subset counting."""

import random

import pytest

from tastemill.operators.itemsets.masks import MASK_BITS, fits_in_bitmasks
from tastemill.operators.itemsets.mining import (
    mine_closed_itemsets,
    mine_frequent_itemsets,
)
from tests import brute
from tests.compare import assert_rows_equal


def generate_baskets(n_items: int) -> list[set[int]]:
    """Generate baskets in which every item occurs at least twice."""
    rng = random.Random(n_items)
    items = [n * 2**33 for n in range(-3, n_items - 3)]
    baskets = [{item, *rng.sample(items, 3)} for item in items * 2]
    return [*baskets, *baskets[:5], {items[0]}]


def make_basket_rows(baskets: list[set[int]], segment: int = 0) -> list[tuple]:
    return [
        (segment, basket_id, item)
        for basket_id, basket in enumerate(baskets)
        for item in basket
    ]


def table(spark, rows):
    return spark.createDataFrame(rows, "segment int, basket long, item long")


@pytest.mark.parametrize("n_items", [MASK_BITS, MASK_BITS + 1])
def test_mining_at_and_above_bitmask_capacity(spark, n_items):
    baskets = generate_baskets(n_items)
    df = table(spark, make_basket_rows(baskets)).drop("segment")
    expected = [
        (list(items), n) for items, n in brute.frequent_itemsets(baskets, 2).items()
    ]
    assert_rows_equal(mine_frequent_itemsets(df, 2), expected)
    assert_rows_equal(mine_closed_itemsets(df, 2), brute.closed_itemsets(baskets, 2))


def test_bit_positions_are_assigned_per_segment(spark):
    segments = {n: generate_baskets(n) for n in (30, MASK_BITS)}
    df = table(
        spark,
        [
            row
            for n, baskets in segments.items()
            for row in make_basket_rows(baskets, n)
        ],
    )
    assert fits_in_bitmasks(
        df["segment", "item"].distinct(), sum(segments), ["segment"]
    )
    expected = [
        (segment, list(items), n)
        for segment, baskets in segments.items()
        for items, n in brute.frequent_itemsets(baskets, 2).items()
    ]
    assert_rows_equal(mine_frequent_itemsets(df, 2, ["segment"]), expected)


def test_one_oversized_segment_disables_bitmasks(spark):
    items = table(spark, [(0, 0, item) for item in range(MASK_BITS + 1)] + [(1, 0, 0)])
    assert not fits_in_bitmasks(items, MASK_BITS + 2, ["segment"])
