"""Test frequent itemset mining against brute-force subset counting."""

import itertools
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, pmod, sequence, spark_partition_id

from tastemill.cli import main
from tastemill.operators.itemsets.baskets import (
    RelativeSupport,
    compute_item_supports,
    make_baskets,
)
from tastemill.operators.itemsets.candidates import (
    find_son_candidates,
    count_candidates,
    generate_next_candidates,
)
from tastemill.operators.itemsets.mining import (
    mine_closed_itemsets,
    mine_frequent_itemsets,
    mine_itemset_families,
    estimate_frequent_itemsets,
)
from tastemill.operators.itemsets.report import build_itemset_lines, write_report
from tastemill.plans.scratch import materialize
from tests import brute
from tests.compare import assert_rows_equal
from tests.files import read_lines, write_lines

_rng = random.Random(3)
BASKETS = [
    {item for item in range(-2, 9) if _rng.random() < 0.45} | {9} for _ in range(50)
]
BASKETS += [set(range(-2, 12))] * 2

PLANS = {
    "in tasks": {},
    "long baskets": {"BASKET_ITEMS": 6},
    "split databases": {"MINING_CELLS": 25},
    "joins only": {"BASKET_ITEMS": 1, "MINING_CELLS": 0},
}


def make_baskets_df(spark, baskets):
    rows = [
        (basket_id, item)
        for basket_id, basket in enumerate(baskets, -3)
        for item in basket
    ]
    return make_baskets(spark.createDataFrame(rows * 2, "b long, i long"), "b", "i")


def collect_supports(itemsets):
    rows = itemsets.select("items", "support").collect()
    supports = {tuple(items): support for items, support in rows}
    assert len(supports) == len(rows)
    return supports


@pytest.mark.parametrize("plan", PLANS)
def test_every_plan_finds_all_frequent_itemsets(spark, lower_limits, plan):
    lower_limits(**PLANS[plan])
    actual = mine_frequent_itemsets(make_baskets_df(spark, BASKETS), 7)
    assert collect_supports(actual) == brute.frequent_itemsets(BASKETS, 7)


@pytest.mark.parametrize("plan", ["in tasks", "long baskets", "split databases"])
def test_every_plan_finds_all_closed_itemsets(spark, lower_limits, plan):
    lower_limits(**PLANS[plan])
    assert_rows_equal(
        mine_closed_itemsets(make_baskets_df(spark, BASKETS), 7),
        brute.closed_itemsets(BASKETS, 7),
    )


def test_many_shared_items_yield_few_families_and_one_closed_itemset(spark):
    baskets = make_baskets_df(spark, [{*range(24), 100 + n} for n in range(20)])
    families = mine_itemset_families(baskets, 20).collect()
    assert (
        len(families) == 24 and sum(2 ** len(f.optional) for f in families) == 2**24 - 1
    )
    assert_rows_equal(mine_closed_itemsets(baskets, 20), [(list(range(24)), 20, True)])


def test_large_family_is_expanded_across_partitions(spark):
    itemsets = mine_frequent_itemsets(make_baskets_df(spark, [range(17)] * 2), 2)
    with_partition_id = materialize(itemsets.withColumn("task", spark_partition_id()))
    assert (
        with_partition_id.select("items").distinct().count()
        == with_partition_id.count()
        == 2**17 - 1
    )
    assert (
        max(n for _, n in with_partition_id.groupBy("task").count().collect())
        < 2**17 / 3
    )


def test_long_patterns_match_frequent_basket_intersections(spark, tmp_path):
    rng = random.Random(1)
    baskets = [frozenset(rng.sample(range(40), rng.randint(5, 30))) for _ in range(14)]
    baskets += [frozenset(range(300))] + [frozenset(range(20, 90))] * 3 + baskets[:2]
    intersections = set()
    for basket in baskets:
        intersections |= {
            common
            for other in (*intersections, basket)
            if len(common := other & basket) >= 10
        }
    basket_ids = {
        s: [n for n, basket in enumerate(baskets) if s <= basket] for s in intersections
    }
    expected = [
        "::".join(",".join(map(str, sorted(ids))) for ids in pattern)
        for pattern in basket_ids.items()
        if len(pattern[1]) >= 3
    ]
    lines = [
        f"{user}::{movie}::::"
        for user, basket in enumerate(baskets)
        for movie in basket
    ]
    ratings = write_lines(tmp_path / "ratings", [*lines, lines[0], "broken"])
    out = tmp_path / "out"
    main(["long-patterns", ratings, "10", "3", str(out)], spark)
    assert len(expected) > 20 and sorted(read_lines(out)) == sorted(expected)


def test_report_part_files_concatenate_to_full_report(spark, tmp_path, lower_limits):
    rows = [(list(items),) for items in brute.frequent_itemsets(BASKETS, 7)]
    itemsets = materialize(spark.createDataFrame(rows, "items array<long>"))
    expected = "".join(
        f"{row.line}\n" for row in sorted(build_itemset_lines(itemsets).collect())
    )
    write_lines(tmp_path / "part-99999", ["stale"])
    lower_limits(KEY_ROWS=20)
    write_report(itemsets, str(tmp_path))
    parts = [path.read_text() for path in sorted(tmp_path.glob("part-*"))]
    assert "".join(parts) == expected and (tmp_path / "_SUCCESS").exists()
    max_per_file, max_per_line = (
        max(t.count("(") for t in texts) for texts in (parts, expected.splitlines())
    )
    assert max_per_file < 40 < max_per_line


def test_support_includes_exact_match_baskets_and_report_sorts_numerically(spark):
    baskets = make_baskets_df(
        spark, [[2, 9, 10], [10, 9, 2], [2, 9, 10, 4], [2, 9], [4, 5]]
    )
    lines = build_itemset_lines(materialize(mine_frequent_itemsets(baskets, 3)))
    assert sorted(map(tuple, lines.collect())) == [
        (1, 3, "(2), (9), (10)"),
        (2, 3, "(2, 9), (2, 10), (9, 10)"),
        (3, 1, "(2, 9, 10)"),
    ]


@pytest.mark.parametrize("n_chunks", [1, 3])
def test_son_finds_all_frequent_itemsets_for_any_chunk_count(spark, n_chunks):
    baskets = make_baskets_df(spark, BASKETS)
    supports = collect_supports(
        count_candidates(baskets, find_son_candidates(baskets, 12, n_chunks))
    )
    assert supports.items() <= brute.frequent_itemsets(BASKETS, 1).items()
    assert supports.items() >= brute.frequent_itemsets(BASKETS, 12).items()


def test_candidates_require_all_subsets_and_may_have_zero_support(spark):
    baskets = make_baskets_df(spark, BASKETS)
    triples = {
        items for items in brute.frequent_itemsets(BASKETS, 8) if len(items) == 3
    }
    triples |= set(itertools.combinations((50, 51, 52, 53), 3))
    triples_df = spark.createDataFrame(
        [(list(items),) for items in triples], "items array<long>"
    )
    candidates = generate_next_candidates(triples_df, 3, compute_item_supports(baskets))
    assert collect_supports(count_candidates(baskets, candidates)) == {
        items: sum(set(items) <= basket for basket in BASKETS)
        for items in itertools.combinations(sorted(set().union(*triples)), 4)
        if triples.issuperset(itertools.combinations(items, 3))
    }


def test_estimated_itemsets_are_correct_outside_25_percent_of_threshold(spark):
    df = spark.range(60_000).select(
        "id", explode(sequence(lit(1), lit(12))).alias("item")
    )
    df = df.filter(pmod(F.hash("id", "item"), col("item") + 1) < 2)
    exact = collect_supports(
        mine_frequent_itemsets(make_baskets(df, "id", "item"), 3_000)
    )
    estimated = collect_supports(estimate_frequent_itemsets(df, "id", "item", 4_000))
    assert {
        items for items, support in exact.items() if support >= 5_000
    } <= estimated.keys()
    assert all(
        support == pytest.approx(exact[items], rel=0.15)
        for items, support in estimated.items()
    )


@pytest.mark.parametrize(
    ("n_baskets", "threshold"), [(0, 20), (2_000, 20), (2_001, 21), (2_100, 21)]
)
def test_relative_support_rounds_up(n_baskets, threshold):
    assert RelativeSupport(percent=1, floor=20).count(n_baskets) == threshold
