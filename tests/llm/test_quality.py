"""Tests for the quality classifier."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tastemill.llm import quality, queries
from tastemill.llm.quality import QualityModel, TrainingConfig
from tastemill.llm.tables import load_corpus_table
from tastemill.llm.words import Words
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    documents,
    random_text,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id long, quality int"


def make_junk_text(seed: object) -> str:
    """Generate synthetic low-quality text."""
    return random_text(60, seed).upper().replace(" ", "!! ")


@pytest.fixture(scope="module")
def examples(spark):
    docs = documents(
        spark,
        [(n, random_text(60, n) if n % 4 else make_junk_text(n)) for n in range(200)],
    )
    return docs, spark.createDataFrame(
        [(n, int(n % 4 > 0)) for n in range(200)], LABELS_SCHEMA
    )


@pytest.fixture(scope="module")
def model(examples) -> QualityModel:
    return QualityModel.train(*examples, TrainingConfig(task_examples=50))


def test_held_out_accuracy(spark, medium_tables):
    labels = load_corpus_table(spark, medium_tables, "labels")
    held_out_df = (
        queries.quality_scores(spark, medium_tables)
        .filter("held_out")
        .join(labels, "doc_id")
    )
    predictions = held_out_df.select("quality", "predicted").collect()
    for label in (0, 1):
        is_correct = [
            predicted == label for quality, predicted in predictions if quality == label
        ]
        assert len(is_correct) > 10 and np.mean(is_correct) >= 0.95


def test_training_and_scores_match_reference_ftrl(examples):
    def featurize(text: str) -> dict[int, float]:
        counts = Counter(
            quality._hash_features(Words.of(pa.array([text]))).ravel().tolist()
        )
        return {
            feature: n / (len(text.split()) + 8) for feature, n in counts.items()
        } | {-1: 1.0}

    def compute_weight(feature: int) -> float:
        thresholded = math.copysign(
            max(abs(linear_sums[feature]) - 0.01, 0), linear_sums[feature]
        )
        return -thresholded / ((0.1 + math.sqrt(grad_sq_sums[feature])) / 2.0 + 0.01)

    def predict_proba(text: str) -> float:
        return 1 / (
            1
            + math.exp(-sum(compute_weight(f) * x for f, x in featurize(text).items()))
        )

    rows = sorted(
        examples[0].join(examples[1], "doc_id").select("text", "quality").collect()
    )
    linear_sums, grad_sq_sums = Counter(), Counter()
    for text, label in (
        rows[n] for n in np.random.default_rng(0).permutation(len(rows))
    ):
        error = predict_proba(text) - label
        for feature, value in featurize(text).items():
            grad = error * value
            prev_sq_sum = grad_sq_sums[feature]
            sigma = (math.sqrt(prev_sq_sum + grad**2) - math.sqrt(prev_sq_sum)) / 2.0
            linear_sums[feature] += grad - sigma * compute_weight(feature)
            grad_sq_sums[feature] += grad**2
    trained = QualityModel.train(*examples, TrainingConfig(epochs=1))
    actual = examples[0].select("text", trained.score("text"))
    assert_rows_equal(
        actual, [(text, predict_proba(text)) for text, _ in rows], tolerance=1e-5
    )


def test_invalid_labels_and_partitioning_do_not_affect_weights(spark, examples, model):
    docs, labels = examples
    extra_docs = documents(spark, [(300, "a"), (301, "b"), (302, "c"), (None, "d")])
    edge_case_labels = [(1, 1), (None, 1), (300, None), (301, 7), (302, 0), (302, 1)]
    retrained = QualityModel.train(
        with_conflicting_columns(docs.union(extra_docs)).repartition(3),
        with_conflicting_columns(
            labels.union(spark.createDataFrame(edge_case_labels, LABELS_SCHEMA))
        ),
        TrainingConfig(task_examples=50, max_examples=None),
    )
    assert (retrained.weights == model.weights).all()


def test_max_examples_limits_training_sample(examples, model):
    sampled_model = QualityModel.train(*examples, TrainingConfig(max_examples=2, l1=0))
    assert 0 < np.count_nonzero(sampled_model.weights) <= 2 * 60 * 4 + 1


def test_scores_full_texts_and_edge_case_rows(spark, model):
    good_rows = [
        (1, None),
        (2, ""),
        *[(3, random_text(50, "new"))] * 2,
        (None, random_text(100_000, 0)),
    ]
    junk_with_good_prefix = f"{random_text(2_000, 1)} {make_junk_text('tail') * 500}"
    docs = documents(
        spark, [*good_rows, (4, make_junk_text("new")), (5, junk_with_good_prefix)]
    )
    assert_rows_equal(
        model.keep_good(with_conflicting_columns(docs)),
        [(*row, *CONFLICTING_COLUMNS) for row in good_rows],
    )


def test_empty_training_set_scores_every_text_one_half(spark, examples):
    untrained = QualityModel.train(
        examples[0], spark.createDataFrame([], LABELS_SCHEMA)
    )
    assert_rows_equal(examples[0].select(untrained.score("text")).distinct(), [(0.5,)])


def test_save_and_load_preserve_weights(spark, model, tmp_path):
    model.save(spark, str(tmp_path / "model"))
    assert (
        QualityModel.load(spark, str(tmp_path / "model")).weights == model.weights
    ).all()
