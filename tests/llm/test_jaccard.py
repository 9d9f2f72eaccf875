"""Tests for the n-gram Jaccard join against a brute-force all-pairs comparison."""

import itertools
import random
from fractions import Fraction

import pyarrow as pa
import pytest

from tastemill.llm.jaccard.join import JaccardJoin, drop_near_duplicates
from tastemill.llm.jaccard.product import overlap_counts
from tastemill.llm.jaccard.shingles import SimilarityConfig
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    documents,
    random_text,
    with_conflicting_columns,
    random_words,
)


def brute_force(rows, similarity: SimilarityConfig) -> tuple[list[tuple], list[tuple]]:
    """Compute the expected `classes` and `links` rows by comparing all document pairs."""
    shingles = {}
    for doc_id, text in rows:
        words, n = (text or "").encode().lower().split(), similarity.n_words
        shingles[doc_id] = {
            tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, bool(words)))
        }
    neighbors = {doc_id: [] for doc_id in shingles}
    links = []
    min_id_by_shingles = {
        frozenset(shingles[doc_id]): doc_id for doc_id in sorted(shingles, reverse=True)
    }
    representatives = set(min_id_by_shingles.values())
    for a, b in itertools.combinations(sorted(shingles), 2):
        overlap = len(shingles[a] & shingles[b])
        union = len(shingles[a]) + len(shingles[b]) - overlap
        if overlap and Fraction(overlap, union) >= Fraction(str(similarity.threshold)):
            neighbors[a].append(b)
            neighbors[b].append(a)
            if {a, b} <= representatives:
                links.append((a, b, overlap, overlap / union))
    component = {}
    for root in sorted(shingles):
        queue = [root]
        for doc_id in queue:
            if doc_id not in component:
                component[doc_id] = root
                queue += neighbors[doc_id]
    return [
        (n, len(shingles[n]), component[n], len(neighbors[n])) for n in shingles
    ], links


@pytest.fixture(scope="module")
def rows() -> list[tuple[int, str | None]]:
    """Build exact and near duplicates, an edit chain, boilerplate and small-vocabulary texts."""
    rng = random.Random(5)

    def apply_random_edits(original: list[str], n_edits: int) -> list[str]:
        edited = list(original)
        for _ in range(n_edits):
            edited[rng.randrange(len(edited))] = rng.choice(["the", "of", "And", "and"])
        return edited

    base_words = random_words(90, "family")
    boilerplate = random_words(40, "notice")
    texts = [random_words(30, "copy")] * 80 + [
        apply_random_edits(base_words, n % 4) for n in range(160)
    ]
    texts += itertools.accumulate(
        [1] * 30, apply_random_edits, initial=random_words(100, "chain")
    )
    texts += [boilerplate + random_words(n % 12, n) for n in range(100)]
    texts += [rng.choices("ab", k=rng.randint(0, 25)) for _ in range(80)]
    ids = rng.sample(range(-(2**61), 2**61), len(texts) - 2) + [-(2**63), 2**63 - 1]
    return [
        *zip(ids, map(" ".join, texts)),
        (0, None),
        (1, "É a"),
        (2, "é A"),
        (3, "é\ta\n"),
    ]


@pytest.mark.parametrize(
    "similarity, block_entries",
    [
        (SimilarityConfig(3, 0.9), 1 << 18),
        (SimilarityConfig(5, 0.8), 1_024),
        (SimilarityConfig(2, 0.35), 2_000),
    ],
)
def test_classes_and_links_match_brute_force(spark, rows, similarity, block_entries):
    join = JaccardJoin.of(documents(spark, rows), similarity, block_entries)
    classes, links = brute_force(rows, similarity)
    assert len(links) > 300
    assert_rows_equal(join.classes(), classes)
    assert_rows_equal(join.links(), links)


def test_threshold_is_inclusive(spark):
    at_threshold = random_words(12, "edge")
    below_threshold = random_words(11, "below")
    texts = [at_threshold, at_threshold[:11], below_threshold, below_threshold[:10]]
    join = JaccardJoin.of(
        documents(spark, enumerate(map(" ".join, texts))), SimilarityConfig(3, 0.9)
    )
    assert_rows_equal(join.links(), [(0, 1, 9, 0.9)])


def test_overlap_counts_sum_dense_and_sparse_columns():
    rng = random.Random(6)
    sets = [
        {*rng.sample(range(2_500), 900), *rng.sample(range(9_000, 99_000), 900)}
        for _ in range(90)
    ]
    left, right = (
        pa.chunked_array([map(sorted, side)]) for side in (sets[:40], sets[40:])
    )
    expected = [[len(a & b) for b in sets[40:]] for a in sets[:40]]
    assert overlap_counts(left, right).tolist() == expected


def test_keeps_one_document_per_class_with_edge_case_rows(spark):
    long_text = random_text(100_000, "long")
    expected = [(1, "a b"), (3, None), (4, None), (5, ""), (None, "a b")]
    expected += [(6, long_text), (8, long_text[:500_000])]
    docs = documents(spark, [*expected, (1, "a b"), (2, "A  b"), (7, f"x {long_text}")])
    result = drop_near_duplicates(with_conflicting_columns(docs))
    assert_rows_equal(result, [(*row, *CONFLICTING_COLUMNS) for row in expected])


def test_rejects_zero_threshold():
    with pytest.raises(ValueError):
        SimilarityConfig(threshold=0)
