"""Tests for exact top-k search against brute-force pairwise scores."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from tastemill.llm import search
from tests.compare import assert_rows_equal
from tests.llm.corpus import with_conflicting_columns


def table(spark, rows, element_type="long"):
    return spark.createDataFrame(
        list(rows), f"vec_id long, embedding array<{element_type}>"
    )


@pytest.mark.parametrize(
    "metric, number, block_components",
    [
        ("inner_product", "long", 150),
        ("squared_distance", "long", 1 << 20),
        ("inner_product", "double", 1 << 20),
    ],
)
def test_matches_brute_force_with_ties_and_duplicates(
    spark, monkeypatch, metric, number, block_components
):
    monkeypatch.setattr(search, "_TASK_CANDIDATES", 2_000)
    rng = np.random.default_rng(0)
    vectors = rng.integers(-2, 3, (2_500, 7)) + rng.integers(-9, 9, (2_500, 1))
    vectors[::3] = vectors[0]
    vectors = vectors / 4 if number == "double" else vectors
    candidates = table(spark, enumerate(vectors.tolist()), number)
    expected = []
    for query in range(0, 2_500, 50):
        products = vectors @ vectors[query]
        distances = ((vectors - vectors[query]) ** 2).sum(1)
        scores, sort_keys = (
            (products, -products) if metric == "inner_product" else (distances,) * 2
        )
        ranked_ids = [
            vec_id
            for vec_id in np.argsort(sort_keys, kind="stable").tolist()
            if vec_id != query
        ]
        expected += [
            (query, n + 1, vec_id, scores[vec_id].item())
            for n, vec_id in enumerate(ranked_ids[:9])
        ]
    queries = candidates.filter("vec_id % 50 = 0")
    actual = search.find_top_matches(
        queries, candidates, 9, metric, block_components=block_components
    )
    assert_rows_equal(actual, expected)


def test_finer_segments_give_tighter_bounds():
    vectors = np.random.default_rng(1).normal(size=(50, 37))
    levels = [search.segment_statistics(vectors, length) for length in (16, 4, 2)]
    coarse, medium, fine, exact = (level @ level.T for level in [*levels, vectors])
    assert (np.diff([coarse, medium, fine, exact], axis=0) < 1e-9).all()


def test_smooth_vectors_are_mostly_pruned(monkeypatch):
    random_walks = np.random.default_rng(2).normal(size=(20_000, 64)).cumsum(axis=1)
    rows = pa.table({"id": np.arange(len(random_walks)), "vector": list(random_walks)})
    pair_counts = []
    exact_values = search._exact_values

    def spy_exact_values(queries, candidates, pairs, *args):
        pair_counts.append(len(pairs))
        return exact_values(queries, candidates, pairs, *args)

    monkeypatch.setattr(search, "_exact_values", spy_exact_values)
    list(
        search._BlockSearch(5, 64, True, True, (16, 4, 2)).run(
            rows[:20], rows.to_batches()
        )
    )
    assert sum(pair_counts[1:]) < 0.01 * 20 * len(random_walks)


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rows = [
        (1, [1.0, 2.0]),
        (1, [1.0, 2.0]),
        (2, [3.0]),
        (3, []),
        (4, None),
        (5, [None, 1.0]),
    ]
    rows += [(6, [float("nan"), 1.0]), (7, [float("-inf"), 1.0]), (None, [9.0, 9.0])]
    vectors = with_conflicting_columns(table(spark, rows, "double"))
    actual = search.find_top_matches(vectors.filter("vec_id IN (1, 4, 6)"), vectors, 5)
    assert_rows_equal(actual, [(1, 1, 2, 3.0), (1, 2, 3, 0.0)])


def test_integer_scores_are_exact_or_raise_on_overflow(spark):
    large_vectors = table(spark, [(1, [2**35 + 1]), (2, [2**25 + 3])])
    assert search.find_top_matches(large_vectors, large_vectors, 1).first().score == (
        2**35 + 1
    ) * (2**25 + 3)
    with pytest.raises(PythonException, match="overflow"):
        search.find_top_matches(
            large_vectors, table(spark, [(1, [2**40])]), 1
        ).collect()
