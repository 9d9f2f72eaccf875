"""Train the block classifier on pages labeled with their main text.

Block features are binary flags plus two ratios. Quantizing the ratios bounds the number of distinct
feature vectors for any corpus, and logistic regression needs only their counts. Spark aggregates
the counts over all pages, so the fit itself is a small computation on the driver.
"""

import dataclasses
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tastemill.kernels.arrow import column_to_numpy, column_to_matrix
from tastemill.llm.arrays import iter_text_slices
from tastemill.llm.extraction.blocks import parse
from tastemill.llm.extraction.classifier import (
    FEATURES,
    Weights,
    extract_block_features,
    get_feature_weights,
)
from tastemill.llm.words import text_or_empty

# Ratio features are quantized to this many steps.
_QUANTIZATION_STEPS = 10
# Weights are in hundredths of the log-odds.
_WEIGHT_SCALE = 100

_FEATURE_COUNTS_SCHEMA = pa.schema(
    {"steps": pa.list_(pa.int32()), "is_content": pa.bool_(), "n": pa.int64()}
)


def train_weights(
    pages: DataFrame,
    prior: Weights = Weights(),
    prior_strength: float = 0.1,
    html_col: str = "html",
    text_col: str = "text",
) -> Weights:
    """Fit the weights for `main_text` from pages and their ground-truth text, one block per line.

    Weights are regularized toward `prior` with precision `prior_strength`, so a feature that never
    occurs keeps its prior weight. The smoothness penalties are copied from `prior`.

    Pages are never truncated, and duplicate rows count each time. Rows with null text are unlabeled
    and skipped; empty text marks a page without an article. A null page has no blocks. Other
    columns are ignored. Returns `prior` if the input is empty.
    """
    if prior_strength <= 0:
        raise ValueError("prior_strength must be positive")
    labeled_df = pages.filter(col(text_col).isNotNull()).select(
        text_or_empty(html_col).alias("html"), text_or_empty(text_col).alias("text")
    )
    partial_counts_df = labeled_df.mapInArrow(
        _count_feature_vectors, "steps array<int>, is_content boolean, n long"
    )
    feature_counts = (
        partial_counts_df.groupBy("steps", "is_content")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    if not feature_counts.num_rows:
        return prior
    coefs = _fit_logistic_regression(
        column_to_matrix(feature_counts, "steps") / _QUANTIZATION_STEPS,
        column_to_numpy(feature_counts, "is_content"),
        column_to_numpy(feature_counts, "n"),
        np.array(get_feature_weights(prior)) / _WEIGHT_SCALE,
        prior_strength,
    )
    return dataclasses.replace(
        prior, **{f: round(w * _WEIGHT_SCALE) for f, w in zip(FEATURES, coefs)}
    )


def _count_feature_vectors(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    counts: Counter[tuple[tuple[int, ...], bool]] = Counter()
    for batch in batches:
        for row_slice in iter_text_slices(batch["html"]):
            for page in batch[row_slice].to_pylist():
                elements, blocks = parse(page["html"])
                content_lines = {
                    " ".join(line.split()) for line in page["text"].split("\n")
                }
                for block, features in zip(
                    blocks, extract_block_features(elements, blocks)
                ):
                    counts[
                        tuple(round(x * _QUANTIZATION_STEPS) for x in features),
                        block.text in content_lines,
                    ] += 1
    rows = [
        dict(zip(_FEATURE_COUNTS_SCHEMA.names, (*key, n))) for key, n in counts.items()
    ]
    yield pa.RecordBatch.from_pylist(rows, _FEATURE_COUNTS_SCHEMA)


def _fit_logistic_regression(
    features: np.ndarray,
    labels: np.ndarray,
    counts: np.ndarray,
    prior: np.ndarray,
    prior_strength: float,
) -> np.ndarray:
    """Return the MAP weights under a Gaussian prior, using Newton's method with step halving."""

    def loss(weights: np.ndarray) -> float:
        margins = features @ weights
        penalty = prior_strength / 2 * np.square(weights - prior).sum()
        return counts @ np.logaddexp(0, np.where(labels, -margins, margins)) + penalty

    weights, tolerance = prior, 0.01 / _WEIGHT_SCALE
    while True:
        probs = 0.5 + 0.5 * np.tanh(features @ weights / 2)
        gradient = features.T @ (counts * (probs - labels)) + prior_strength * (
            weights - prior
        )
        hessian = (features.T * (counts * probs * (1 - probs))) @ features
        step = np.linalg.solve(hessian + prior_strength * np.eye(len(prior)), gradient)
        while np.abs(step).max() > tolerance and loss(weights - step) >= loss(weights):
            step /= 2
        if np.abs(step).max() <= tolerance:
            return weights
        weights = weights - step
