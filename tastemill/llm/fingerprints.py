"""Text fingerprints based on a homomorphic multiset hash of paragraphs.

Each paragraph is hashed to a wide vector, and a fingerprint is the lane-wise sum of those vectors
modulo 2^16 (Bellare and Micciancio, 1997; Lewi, Kim, Maykov and Weis, 2019). Fingerprints are
therefore order-independent, a paragraph is inserted or deleted by adding or subtracting its vector,
and the fingerprint of a collection is the sum of the fingerprints of its texts.

The first lanes are uniformly distributed and distinguish multisets. One lane counts paragraphs. The
rest form a count sketch: each paragraph adds +1 or -1 to one bucket per row, so subtracting two
fingerprints estimates the size of the symmetric difference. The width protects against accidental
collisions, not against deliberate collision attacks.
"""

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    expr,
    format_string,
    lit,
    shiftright,
    transform,
    unhex,
)

from tastemill.llm.arrays import binary_array, flatten_texts, is_run_start
from tastemill.llm.frames import unique_column_name
from tastemill.llm.words import text_or_empty

UNIFORM_LANES = 63
ROWS, BUCKETS = 3, 128
LANES = UNIFORM_LANES + 1 + ROWS * BUCKETS

_LANE_DTYPE = np.dtype("<i2")
_COUNT_LANE = UNIFORM_LANES
_HASH_BYTES = UNIFORM_LANES * _LANE_DTYPE.itemsize + ROWS
# Maximum number of paragraph vectors held in memory at once.
_PARAGRAPH_BATCH_SIZE = 4_096


def fingerprint(text: Column | str) -> Column:
    """Compute the 896-byte fingerprint of a text of any length, without truncation.

    Paragraphs are split on newlines and stripped of surrounding whitespace. Blank paragraphs are
    ignored, so null, empty and blank texts all have the zero fingerprint. Duplicate paragraphs count
    each time, modulo 65,536. The result is deterministic and depends only on this column.
    """

    @arrow_udf("binary")
    def compute_fingerprint(texts: pa.Array) -> pa.Array:
        return _pack_lanes(_sum_paragraph_hashes(texts))

    return compute_fingerprint(text_or_empty(text))


def update_fingerprint(
    old_fingerprint: Column | str,
    inserted: Column | str | None = None,
    deleted: Column | str | None = None,
) -> Column:
    """Update a fingerprint by adding the paragraphs of `inserted` and removing those of `deleted`.

    The rest of the document is not needed. Nulls are treated as empty text.
    """

    @arrow_udf("binary")
    def apply_delta(old: pa.Array, added: pa.Array, removed: pa.Array) -> pa.Array:
        return _pack_lanes(
            _unpack_lanes(old)
            + _sum_paragraph_hashes(added)
            - _sum_paragraph_hashes(removed)
        )

    texts = [
        lit("") if text is None else text_or_empty(text) for text in (inserted, deleted)
    ]
    return apply_delta(old_fingerprint, *texts)


def estimate_jaccard(first: Column | str, second: Column | str) -> Column:
    """Estimate the Jaccard similarity of two paragraph multisets from their fingerprints.

    The estimate is between 0 and 1, and is usually within 0.05 of the true value for texts with
    fewer than 65,536 paragraphs. Equal fingerprints give exactly 1. Null is treated as empty text,
    which has no overlap with any non-empty text.
    """

    @arrow_udf("double")
    def compute_similarity(left: pa.Array, right: pa.Array) -> pa.Array:
        a, b = _unpack_lanes(left), _unpack_lanes(right)
        n_a, n_b = (
            lanes[:, _COUNT_LANE].astype(np.int64) % (1 << 16) for lanes in (a, b)
        )
        total = n_a + n_b
        n_diff = _estimate_diff_count((a - b)[:, _COUNT_LANE + 1 :]).clip(
            np.abs(n_a - n_b), total
        )
        return pa.array(
            np.divide(total - n_diff, total + n_diff, np.ones(len(a)), where=total > 0)
        )

    return compute_similarity(first, second)


def collection_fingerprints(
    docs: DataFrame, keys: Sequence[str], text_col: str = "text"
) -> DataFrame:
    """Group by `keys` and return the `fingerprint` of all paragraphs in each group.

    The result does not depend on row order or on how paragraphs are distributed across rows. Lanes
    are partially aggregated before the shuffle, so skewed groups add no cost. Null keys form a group
    and duplicate rows count. Empty input gives no rows, or the zero fingerprint if `keys` is empty.
    """

    @arrow_udf("array<short>")
    def compute_lanes(texts: pa.Array) -> pa.Array:
        lanes = _sum_paragraph_hashes(texts).ravel()
        return pa.FixedSizeListArray.from_arrays(lanes, LANES).cast(
            pa.list_(pa.int16())
        )

    def to_hex(lane_sum: Column) -> Column:
        low, high = (shiftright(lane_sum, bits).bitwiseAND(0xFF) for bits in (0, 8))
        return format_string("%02x%02x", low, high)

    lanes_col = unique_column_name(docs)
    lanes_df = docs.select(
        *keys, compute_lanes(text_or_empty(text_col)).alias(lanes_col)
    )
    sums = expr(
        f"array({', '.join(f'nvl(sum({lanes_col}[{i}]), 0)' for i in range(LANES))})"
    )
    packed = unhex(array_join(transform(sums, to_hex), ""))
    return lanes_df.groupBy(*keys).agg(packed.alias("fingerprint"))


def _estimate_diff_count(bucket_diffs: np.ndarray) -> np.ndarray:
    """Estimate the number of differing paragraphs from each row of bucket differences.

    An outlier bucket holds one repeated paragraph and is counted at its full magnitude. In the
    others, distinct paragraphs partly cancel like the steps of a random walk. The walk's expected
    distance from zero grows only while it is at zero, which lets us infer length from distance.
    """
    magnitudes = np.abs(bucket_diffs.astype(np.int32))
    is_outlier = magnitudes > 4 * (np.median(magnitudes, axis=1, keepdims=True) + 1)
    inlier_mean = magnitudes.mean(axis=1, where=~is_outlier)
    walk_lengths, step = np.linspace(0, 50, 2_001, retstep=True)
    midpoints = walk_lengths[1:] - step / 2
    expected = np.append(0, np.cumsum(np.i0(midpoints) * np.exp(-midpoints)) * step)
    per_bucket = np.maximum(
        np.interp(inlier_mean, expected, walk_lengths), np.pi / 2 * inlier_mean**2
    )
    return per_bucket * BUCKETS + magnitudes.sum(axis=1, where=is_outlier) / ROWS


def _sum_paragraph_hashes(texts: pa.Array) -> np.ndarray:
    """Sum the paragraph hash vectors of each text, returning one row of lanes per text."""
    sums = np.zeros((len(texts), LANES), _LANE_DTYPE)
    for text_indices, hashes in _iter_paragraph_hashes(texts):
        vectors = np.zeros((len(text_indices), LANES), _LANE_DTYPE)
        bucket_hashes = hashes[:, -ROWS:].astype(np.int64)
        vectors[:, :UNIFORM_LANES], vectors[:, _COUNT_LANE] = (
            hashes[:, :-ROWS].view(_LANE_DTYPE),
            1,
        )
        buckets = _COUNT_LANE + 1 + np.arange(ROWS) * BUCKETS + bucket_hashes % BUCKETS
        np.put_along_axis(
            vectors, buckets, np.where(bucket_hashes < 128, 1, -1), axis=1
        )
        run_starts = np.flatnonzero(is_run_start(text_indices))
        sums[text_indices[run_starts]] += np.add.reduceat(
            vectors, run_starts, dtype=_LANE_DTYPE
        )
    return sums


def _iter_paragraph_hashes(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of (text indices, hash bytes), with one row per paragraph."""
    text_indices, hashes = [], []

    def build_batch() -> tuple[np.ndarray, np.ndarray]:
        return np.array(text_indices), np.frombuffer(
            b"".join(hashes), np.uint8
        ).reshape(-1, _HASH_BYTES)

    for i, text in enumerate(texts.cast(pa.binary())):
        for paragraph in filter(None, map(bytes.strip, text.as_py().split(b"\n"))):
            text_indices.append(i)
            hashes.append(hashlib.shake_128(paragraph).digest(_HASH_BYTES))
            if len(text_indices) == _PARAGRAPH_BATCH_SIZE:
                yield build_batch()
                text_indices, hashes = [], []
    if text_indices:
        yield build_batch()


def _pack_lanes(lanes: np.ndarray) -> pa.Array:
    offsets = np.arange(len(lanes) + 1) * LANES * _LANE_DTYPE.itemsize
    return binary_array(lanes.ravel().view(np.uint8), offsets)


def _unpack_lanes(fingerprints: pa.Array) -> np.ndarray:
    size = LANES * _LANE_DTYPE.itemsize
    data, offsets = flatten_texts(fingerprints.cast(pa.binary()).fill_null(bytes(size)))
    if (np.diff(offsets) != size).any():
        raise ValueError(f"a fingerprint has {size} bytes")
    return data.view(_LANE_DTYPE).reshape(-1, LANES)
