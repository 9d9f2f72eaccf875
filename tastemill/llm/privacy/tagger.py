"""Train the character-level PII tagger on labeled spans and apply it to full texts."""

import functools
import json
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tastemill.llm.arrays import binary_array, flatten_texts, iter_text_slices
from tastemill.llm.frames import sample_by_hash
from tastemill.llm.privacy.network import Network
from tastemill.llm.privacy.patterns import PII_PATTERNS, SPANS_SCHEMA, Span
from tastemill.llm.privacy.windows import N_SYMBOLS, Windows, reconcile_proposals
from tastemill.llm.words import text_or_empty
from tastemill.plans.scratch import materialize

# Window width and per-side margin in characters, for inference and for training.
_WIDTH, _MARGIN = 256, 24
_TRAINING_WIDTH, _TRAINING_MARGIN = 96, 4
# Windows per inference batch. Their gate activations should fit in the CPU cache.
_WINDOW_BATCH_SIZE = 768
# Adam's decay rates for the first and second moment estimates (beta1 and beta2).
_MOMENTUM, _SQUARE_MOMENTUM = 0.9, 0.99
# Maximum L2 norm of the gradient, per window.
_GRADIENT_CLIP = 2.0


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters.

    Training uses at most `max_windows` distinct windows of 96 labeled characters, sampled by hash.
    Adam runs `steps` updates of `batch` windows each, and the learning rate decays from `rate` to
    zero. `embedding` is the character embedding size and `hidden` the LSTM size per direction.
    """

    max_windows: int = 20_000
    steps: int = 700
    batch: int = 32
    rate: float = 0.03
    embedding: int = 8
    hidden: int = 12
    seed: int = 0


@dataclass(frozen=True, eq=False)
class Tagger:
    """A `network` with a few thousand parameters, and the span `kinds` that its tags encode."""

    network: Network
    kinds: tuple[str, ...]

    @classmethod
    def train(
        cls,
        labeled: DataFrame,
        kinds: Sequence[str] = tuple(PII_PATTERNS),
        training: TrainingConfig = TrainingConfig(),
        text_col: str = "text",
        spans_col: str = "spans",
    ) -> "Tagger":
        """Train a tagger for `kinds` on texts of any length, each with an array of all its spans.

        Rows with a null array are unlabeled and are dropped; null text is treated as empty. Spans
        of other kinds or with a null field are ignored, and where two overlap the later one takes
        precedence. Windows are deduplicated, and other columns are ignored. With no training
        windows, the tagger detects nothing.
        """
        text = text_or_empty(text_col)
        spans = col(spans_col).cast(SPANS_SCHEMA)
        examples = labeled.filter(spans.isNotNull()).select(
            text.alias("text"), spans.alias("spans")
        )
        split_into_windows = functools.partial(_iter_labeled_windows, tuple(kinds))
        windows = materialize(
            examples.mapInArrow(split_into_windows, "symbols binary, tags binary")
        )
        sample = sample_by_hash(windows, training.max_windows, training.seed).toArrow()
        dims = N_SYMBOLS, len(kinds), training.embedding, training.hidden
        network = Network.untrained(*dims, training.seed)
        if sample.num_rows:
            columns = (
                flatten_texts(column.combine_chunks())[0] for column in sample.columns
            )
            symbols, tags = (values.reshape(-1, _TRAINING_WIDTH) for values in columns)
            _fit(network, symbols, tags, training)
        return cls(network, tuple(kinds))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Tagger":
        """Load a tagger written by `save`."""
        kinds, params = json.loads(spark.read.text(path).first()[0])
        return cls(
            Network(*(np.array(values, np.float32) for values in params)), tuple(kinds)
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the tagger as a single line of JSON to the new directory `path`."""
        line = json.dumps(
            [self.kinds, [param.tolist() for param in self.network.arrays()]]
        )
        spark.range(1, numPartitions=1).select(lit(line)).write.text(path)

    def tag(self, texts: pa.Array) -> list[list[Span]]:
        """Return each text's spans in order. Texts are never truncated and must not be null."""
        proposals = []
        for windows in Windows.of(texts, _WIDTH, _MARGIN, _WINDOW_BATCH_SIZE):
            scores = self.network.emissions(windows.symbols)
            proposals += windows.proposals(self.network.best_tags(scores), scores)
        spans: list[list[Span]] = [[] for _ in range(len(texts))]
        for proposal in reconcile_proposals(proposals):
            spans[proposal.text].append(
                Span(self.kinds[proposal.kind], proposal.start, proposal.end)
            )
        return spans


def _iter_labeled_windows(
    kinds: tuple[str, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for rows in (
        batch[chunk] for batch in batches for chunk in iter_text_slices(batch["text"])
    ):
        tags = [
            _build_padded_tags(len(row["text"]), row["spans"], kinds)
            for row in rows.to_pylist()
        ]
        for windows in Windows.of(
            rows["text"], _TRAINING_WIDTH, _TRAINING_MARGIN, 10_000
        ):
            positions = zip(windows.text, windows.start + _TRAINING_MARGIN)
            window_tags = np.concatenate(
                [tags[i][start : start + _TRAINING_WIDTH] for i, start in positions]
            )
            offsets = np.arange(len(windows.text) + 1) * _TRAINING_WIDTH
            columns = [
                binary_array(values, offsets)
                for values in (windows.symbols.T.ravel(), window_tags)
            ]
            yield pa.record_batch(columns, ["symbols", "tags"])


def _build_padded_tags(
    length: int, spans: list[dict | None], kinds: tuple[str, ...]
) -> np.ndarray:
    """Return a text's BIO tags, padded by one margin on the left and a full window on the right."""
    padded = np.zeros(_TRAINING_MARGIN + length + _TRAINING_WIDTH, np.uint8)
    tags = padded[_TRAINING_MARGIN:][:length]
    for span in filter(None, spans):
        if span["kind"] in kinds and None not in span.values():
            span_tags = tags[max(span["start"], 0) : max(span["end"], 0)]
            span_tags[:] = 2 * kinds.index(span["kind"]) + 2
            span_tags[:1] -= 1
    return padded


def _fit(
    network: Network, symbols: np.ndarray, tags: np.ndarray, training: TrainingConfig
) -> None:
    """Train the network in place with Adam (Kingma and Ba, 2015) and gradient clipping."""
    params = network.arrays()
    first_moments, second_moments = (
        [np.zeros_like(param) for param in params] for _ in range(2)
    )
    order = np.random.default_rng(training.seed).permutation(len(symbols))
    for step, batch in enumerate(np.resize(order, (training.steps, training.batch)), 1):
        grads = network.gradient(symbols[batch].T, tags[batch].T)[1].arrays()
        grad_norm = np.sqrt(sum(np.square(grad).sum() for grad in grads))
        scale = 1 / max(training.batch, grad_norm / _GRADIENT_CLIP)
        bias_correction = np.sqrt(1 - _SQUARE_MOMENTUM**step) / (1 - _MOMENTUM**step)
        step_size = (
            training.rate * min(1.0, 2 * (1 - step / training.steps)) * bias_correction
        )
        for param, grad, first_moment, second_moment in zip(
            params, grads, first_moments, second_moments
        ):
            first_moment += (1 - _MOMENTUM) * (grad * scale - first_moment)
            second_moment += (1 - _SQUARE_MOMENTUM) * (
                np.square(grad * scale) - second_moment
            )
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
