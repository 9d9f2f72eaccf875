"""A quality classifier: logistic regression on hashed word n-grams, trained with FTRL.

Features are the unigrams and bigrams of both words and word shapes. A shape encodes the word's
character classes, its length, and whether it repeats the previous word. Shapes generalize to words
and languages unseen in training. Feature values are counts normalized by the text's word count.

Training uses Follow-the-Regularized-Leader with per-feature learning rates (McMahan et al., 2013),
whose L1 penalty keeps the weights sparse. Tasks train on separate shards of the examples, and their
weights are averaged (Mann et al., 2009).
"""

import functools
import math
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, broadcast, col, lit, xxhash64

from tastemill.llm.arrays import offsets_to_parent_indices, scrambled, iter_text_slices
from tastemill.llm.words import PHRASE_HASH_BASES, Words, text_or_empty
from tastemill.plans.groups import map_groups
from tastemill.plans.scratch import materialize_with_count
from tastemill.plans.skew import hash_shard

FEATURE_BITS = 20
# The intercept is stored after the feature weights.
_INTERCEPT_INDEX = 1 << FEATURE_BITS
# Added to a text's word count, so that very short texts do not get extreme scores.
_SMOOTHING_WORDS = 8
# Maximum number of labels to broadcast, at roughly 30 bytes each.
_MAX_BROADCAST_LABELS = 1_000_000


def _build_char_class_table() -> np.ndarray:
    """Map each byte to a class bit: lower, upper, digit, punctuation, ! or ?, symbol, non-ASCII."""
    char_classes = np.where(np.arange(256) < 128, 32, 64).astype(np.uint8)
    charsets = [
        string.ascii_lowercase,
        string.ascii_uppercase,
        string.digits,
        ".,;:'\"-()",
        "!?",
    ]
    for bit, characters in enumerate(charsets):
        char_classes[list(characters.encode())] = 1 << bit
    char_classes[list(string.whitespace.encode())] = 0
    return char_classes


_CHAR_CLASS_TABLE = _build_char_class_table()


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters.

    Training uses at most `max_examples` labeled documents, sampled by id hash; None uses all.
    Each task trains on about `task_examples` of them for `epochs` passes. `alpha` and `beta` set
    the learning rates, and `l1` and `l2` the regularization strength.
    """

    max_examples: int | None = 20_000
    task_examples: int = 2_000
    epochs: int = 8
    alpha: float = 2.0
    beta: float = 0.1
    l1: float = 0.01
    l2: float = 0.01
    seed: int = 0


@dataclass(frozen=True, eq=False)
class QualityModel:
    """The `weights` of all hashed features and the intercept: 4 MB regardless of corpus size."""

    weights: np.ndarray

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        training: TrainingConfig = TrainingConfig(),
        id_col: str = "doc_id",
        text_col: str = "text",
        label_col: str = "quality",
    ) -> "QualityModel":
        """Train on the documents labeled 1 (good) or 0 in `labels`, using only text as input.

        Null ids, other label values, and ids with conflicting labels are dropped. Labels are
        deduplicated but documents are not; null text is treated as empty. Other columns are
        ignored. With no training examples, the model scores every text 0.5.
        """
        labels_df = labels.select(
            col(id_col).alias("id"), col(label_col).cast("double").alias("y")
        )
        labels_df = (
            labels_df.filter("id IS NOT NULL AND y IN (0, 1)")
            .groupBy("id")
            .agg(avg("y").alias("label"))
            .filter("label IN (0, 1)")
        )
        if training.max_examples is not None:
            sample_key = xxhash64(lit(training.seed), "id")
            labels_df = labels_df.orderBy(sample_key, "id").limit(training.max_examples)
        labels_df, n_examples = materialize_with_count(labels_df)
        if n_examples <= _MAX_BROADCAST_LABELS:
            labels_df = broadcast(labels_df)

        n_shards = max(-(-n_examples // training.task_examples), 1)
        texts = docs.select(col(id_col).alias("id"), col(text_col).alias("text"))
        examples = texts.join(labels_df, "id").withColumns(
            {"text": text_or_empty("text"), "share": hash_shard(lit(n_shards), "id")}
        )
        fit = functools.partial(_fit_shard, training=training)
        shard_weights = map_groups(
            examples, ["share"], fit, "feature int, weight double, n_examples int"
        )
        # Sum as decimals so the result is order-independent. Every shard emits an intercept row.
        weighted = (col("weight") * col("n_examples")).cast("decimal(28, 9)")
        sums = shard_weights.groupBy("feature").agg(
            F.sum(weighted).cast("double").alias("weight"),
            F.sum("n_examples").alias("n_examples"),
        )
        table = sums.toArrow()
        return cls._of(table, divisor=table["n_examples"].to_numpy().max(initial=1))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "QualityModel":
        """Load a model written by `save`."""
        return cls._of(spark.read.parquet(path).toArrow())

    @classmethod
    def _of(cls, table: pa.Table, divisor: int = 1) -> "QualityModel":
        weights = np.zeros(_INTERCEPT_INDEX + 1, np.float32)
        weights[table["feature"].to_numpy()] = table["weight"].to_numpy() / divisor
        return cls(weights)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the nonzero weights and the intercept as Parquet to the new directory `path`."""
        features = np.union1d(np.flatnonzero(self.weights), [_INTERCEPT_INDEX])
        table = pa.table({"feature": features, "weight": self.weights[features]})
        spark.createDataFrame(table).write.parquet(path)

    def score(self, text: Column | str) -> Column:
        """Return the probability that a full text, of any length, is high quality. Identical texts
        get the same score; null, empty and blank texts are scored by the intercept alone.
        """
        weights = self.weights

        @arrow_udf("double")
        def quality_score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                for chunk in iter_text_slices(texts):
                    yield pa.array(_scores(texts[chunk], weights))

        return quality_score(text_or_empty(text))

    def keep_good(
        self, docs: DataFrame, min_score: float = 0.5, text_col: str = "text"
    ) -> DataFrame:
        """Filter `docs` to the rows whose text scores at least `min_score`, adding no columns."""
        return docs.filter(self.score(text_col) >= min_score)


def _hash_features(words: Words) -> np.ndarray:
    """Return four feature indices per word: the unigram and bigram of the word and of its shape."""

    def lag(values: np.ndarray) -> np.ndarray:
        shifted = np.concatenate([np.zeros(1, values.dtype), values])
        shifted[words.first] = 0
        return shifted[:-1]

    char_classes = _CHAR_CLASS_TABLE[words.data]
    shapes = np.minimum(words.ends - words.starts, 12)
    for component in (
        np.bitwise_or.reduceat(char_classes, words.starts),
        char_classes[words.starts],
        char_classes[words.ends - 1],
        words.hashes == lag(words.hashes),
    ):
        shapes = shapes << 8 | component
    features = []
    for tokens in (words.hashes, scrambled(shapes)):
        features += [
            tokens,
            (lag(tokens) * PHRASE_HASH_BASES[0] + tokens) * PHRASE_HASH_BASES[1],
        ]
    return (np.stack(features) >> (64 - FEATURE_BITS)).view(np.int64)


def _scores(texts: pa.Array, weights: np.ndarray) -> np.ndarray:
    words = Words.of(texts)
    word_weights = weights[_hash_features(words)].sum(axis=0, dtype=np.float64)
    dot_products = np.bincount(
        offsets_to_parent_indices(words.first), word_weights, minlength=len(texts)
    )
    logits = (
        dot_products / (np.diff(words.first) + _SMOOTHING_WORDS)
        + weights[_INTERCEPT_INDEX]
    )
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _iter_sparse_vectors(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each text's distinct feature indices and their values, including the intercept."""
    for chunk in iter_text_slices(texts):
        words = Words.of(texts[chunk])
        for text_features in np.split(_hash_features(words), words.first[1:-1], axis=1):
            features, counts = np.unique(text_features, return_counts=True)
            values = np.append(
                counts / (text_features.shape[1] + _SMOOTHING_WORDS), 1.0
            )
            yield np.append(features, _INTERCEPT_INDEX).astype(np.int32), values.astype(
                np.float32
            )


def _fit_shard(examples: pa.Table, training: TrainingConfig) -> pa.Table:
    """Run FTRL-Proximal on one shard of examples, in an order determined only by the seed."""
    examples = examples.sort_by([("text", "ascending"), ("label", "ascending")])
    vectors = list(_iter_sparse_vectors(examples["text"].combine_chunks()))
    labels = examples["label"].to_numpy()
    # Per-feature FTRL state: z is the adjusted gradient sum and n the sum of squared gradients.
    z_state, sqrt_n_state = np.zeros((2, _INTERCEPT_INDEX + 1))

    def compute_weights(z: np.ndarray, sqrt_n: np.ndarray) -> np.ndarray:
        soft_thresholded = z - z.clip(-training.l1, training.l1)
        return -soft_thresholded / (
            (training.beta + sqrt_n) / training.alpha + training.l2
        )

    rng = np.random.default_rng(training.seed)
    for _ in range(training.epochs):
        for example_idx in rng.permutation(len(vectors)):
            features, values = vectors[example_idx]
            z, sqrt_n = z_state[features], sqrt_n_state[features]
            weights = compute_weights(z, sqrt_n)
            predicted = 0.5 + 0.5 * math.tanh((weights * values).sum() / 2)
            gradient = (predicted - labels[example_idx]) * values
            new_sqrt_n = np.sqrt(sqrt_n**2 + gradient**2)
            z_state[features] = (
                z + gradient - (new_sqrt_n - sqrt_n) / training.alpha * weights
            )
            sqrt_n_state[features] = new_sqrt_n

    weights = compute_weights(z_state, sqrt_n_state)
    active_features = np.union1d(np.flatnonzero(weights), [_INTERCEPT_INDEX]).astype(
        np.int32
    )
    n_examples = np.full(len(active_features), len(vectors), np.int32)
    return pa.table(
        {
            "feature": active_features,
            "weight": weights[active_features],
            "n_examples": n_examples,
        }
    )
