"""Tests for mixing sources according to target weights."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, sqrt

from tastemill.llm import mixing
from tastemill.llm.mixing import MixConfig
from tests.compare import assert_rows_equal
from tests.llm.corpus import CONFLICTING_COLUMNS, with_conflicting_columns

SCHEMA = "doc_id long, text string, source string"


@pytest.fixture(scope="module")
def docs(spark):
    """Build sources of 100, 1,000, 6,900 and 2,000 words, with 5 to 15 words per document."""
    sources = ["a"] * 10 + ["b"] * 100 + ["c"] * 690 + [None] * 200
    rows = [
        (n, "w " * (5, 15, 9, 11, 10)[n % 5], source)
        for n, source in enumerate(sources)
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_meets_redistributed_targets_with_balanced_shards(docs):
    config = MixConfig(scale=1.5, max_repeats=2, min_shards=7, block_words=50)
    mix = mixing.plan_mix(docs, mixing.cycling_weights(3, 1, 2), config)
    documents = mix.documents.collect()
    draws = mix.draws.collect()
    # Of 15,000 words, `a` and null are capped at 200 and 4,000; the excess pushes `b` over its cap.
    targets = {"a": 200, "b": 2_000, "c": 8_800, None: 4_000}
    assert {row.source: row.target for row in documents} == targets

    source_by_id = {row.id: row.source for row in documents}
    source_words = Counter()
    shard_words = Counter()
    for draw in draws:
        source_words[source_by_id[draw.id]] += draw.size
        shard_words[draw.shard] += draw.size
    assert source_words == pytest.approx(targets, abs=7.5)
    assert shard_words == pytest.approx(dict.fromkeys(range(7), 15_000 / 7), rel=0.06)
    draw_counts = Counter(draw.id for draw in draws)
    assert len(draw_counts) == 1_000 and set(draw_counts.values()) == {1, 2}
    for shard in range(7):
        positions = sorted(draw.position for draw in draws if draw.shard == shard)
        assert positions == list(range(len(positions)))

    repartitioned_mix = mixing.plan_mix(
        docs.repartition(3), mixing.cycling_weights(3, 1, 2), config
    )
    assert_rows_equal(repartitioned_mix.draws, draws)


def test_short_documents_fill_target_when_long_document_would_exceed_it(spark):
    rows = [(n, "w " * (1_000 if n < 8 else 20), "s") for n in range(58)]
    mix = mixing.plan_mix(
        spark.createDataFrame(rows, SCHEMA), {"s": 1}, MixConfig(scale=0.1)
    )
    assert [draw.size for draw in mix.draws.collect()] == [20] * 45


def test_any_number_of_short_documents_can_fill_target(spark):
    rows = [(n, "w " * (5_000 if n < 100 else 1), "s") for n in range(1_100)]
    mix = mixing.plan_mix(
        spark.createDataFrame(rows, SCHEMA), {"s": 1}, MixConfig(scale=0.001)
    )
    assert [draw.size for draw in mix.draws.collect()] == [1] * 501


def test_targets_match_iterative_redistribution(spark):
    rng = np.random.default_rng(0)
    sizes = {f"s{n:02}": int(size) for n, size in enumerate(rng.integers(1, 400, 30))}
    weights = {source: (3, 1, 2)[n % 3] for n, source in enumerate(sizes)}
    targets, uncapped, excess = Counter(), set(sizes), 1.5 * sum(sizes.values())
    while excess > 1e-9:
        total_weight = sum(weights[source] for source in uncapped)
        targets.update(
            {source: excess * weights[source] / total_weight for source in uncapped}
        )
        overflow = {
            s: targets[s] - 2 * sizes[s] for s in uncapped if targets[s] > 2 * sizes[s]
        }
        targets.subtract(overflow)
        uncapped, excess = uncapped - overflow.keys(), sum(overflow.values())
    rows = [(n, "w " * size, source) for n, (source, size) in enumerate(sizes.items())]
    mix = mixing.plan_mix(
        spark.createDataFrame(rows, SCHEMA), weights, MixConfig(1.5, 2)
    )
    assert_rows_equal(mix.documents.select("source", "target"), targets.items())


def test_sources_without_positive_weight_get_zero_target(docs):
    config = MixConfig(scale=0.1, min_shards=1, shard_words=400, block_words=50)
    mix = mixing.plan_mix(docs, {"b": 1, None: 3, "c": -1, "absent": 5}, config)
    targets = [("a", 0.0), ("b", 250.0), ("c", 0.0), (None, 750.0)]
    assert_rows_equal(mix.documents.select("source", "target").distinct(), targets)
    assert mix.n_shards == 3


def test_assigns_each_block_once_with_random_shuffle_variance(spark):
    sources = spark.createDataFrame(
        [(0, 9_000), (1, 0), (2, 3_001)], "source_no int, quota long"
    )
    assignments = mixing.assign_blocks_to_shards(sources, 300, seed=0).collect()
    expected_blocks = [(0, n) for n in range(9_000)] + [(2, n) for n in range(3_001)]
    assert sorted((row.source_no, row.block) for row in assignments) == expected_blocks
    assert sorted(Counter(row.shard for row in assignments).values()) == [40] * 299 + [
        41
    ]
    last_source_counts = np.bincount(
        [row.shard for row in assignments if row.source_no == 2]
    )
    assert last_source_counts.var() == pytest.approx(40 * 0.25 * 0.75, rel=0.25)


@pytest.mark.parametrize(
    "pool, marked, n_draws", [(12, 9, 6), (5_000, 1_000, 2_500), (4, 4, 2)]
)
def test_draws_follow_hypergeometric_distribution(spark, pool, marked, n_draws):
    params = [lit(n).cast("long") for n in (pool, marked, n_draws)]
    samples = (
        spark.range(4_000).select(mixing.hypergeometric(*params, col("id"))).collect()
    )
    ecdf = (
        np.bincount([row[0] for row in samples], minlength=n_draws + 1).cumsum() / 4_000
    )
    combinations = [
        math.comb(marked, n) * math.comb(pool - marked, n_draws - n)
        for n in range(len(ecdf))
    ]
    total_combinations = math.comb(pool, n_draws)
    assert ecdf == pytest.approx(
        np.cumsum([n / total_combinations for n in combinations]), abs=0.03
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    long_row = (5, "word " * 200_000, "s")
    rows = [
        (1, None, "s"),
        (2, " ", "empty"),
        (3, "a b", None),
        (3, "a b", None),
        (None, "a", "s"),
    ]
    df = with_conflicting_columns(spark.createDataFrame([*rows, long_row], SCHEMA))
    config = MixConfig(scale=9, max_repeats=2, min_shards=2)
    mixed = mixing.mix_documents(df, sqrt("source_size"), config, place_col="where")
    assert_rows_equal(
        mixed.drop("where"),
        [(*row, *CONFLICTING_COLUMNS) for row in (rows[2], long_row)] * 2,
    )
