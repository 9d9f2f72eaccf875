"""The incidence matrix of documents by n-grams, reduced to what its product can need.

The matrix is shuffled twice, in blocks. By columns, every n-gram's documents are counted: a column
with one entry adds to no overlap and goes, and the others are renumbered from rare to common. By
rows, a document goes if it has fewer entries left than any partner would have to share.
"""

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode

from tastemill.llm.arrays import (
    list_array,
    counts_to_offsets,
    offsets_to_parent_indices,
    find_in_sorted,
    run_slices,
    scrambled,
    iter_text_slices,
)
from tastemill.llm.jaccard.shingles import SimilarityConfig
from tastemill.plans.skew import get_shuffle_partitions, repartition_by_keys

# One entry in so many is drawn to spot the columns that would swamp a task. That only steers which
# task gets their entries, never which entries there are.
_SAMPLE_INTERVAL = 1_024
_MAX_HOT_COLUMNS = 1 << 20
_MAP_SLICE_BYTES = 4 << 20

# A column's number holds, from its high bits down: its frequency class, its band, and its place
# in that band. Crowded columns are the highest class.
_CLASS_SHIFT = 56
_BAND_SHIFT = 28
_CROWDED_CLASS = 127


def summarize_ngram_sets(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """For each `id` and `text`: its set's `size` and 128-bit `digest`, and a `sample` of it."""

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, grams, offsets in _iter_ngram_sets(batches, similarity):
            lots = scrambled(grams + np.repeat(ids, np.diff(offsets)))
            drawn = np.flatnonzero(lots % _SAMPLE_INTERVAL == 0)
            yield pa.record_batch(
                {
                    "id": ids,
                    "size": np.diff(offsets),
                    "digest": _hash_sets(grams, offsets),
                    "sample": list_array(grams[drawn], np.searchsorted(drawn, offsets)),
                }
            )

    return texts.mapInArrow(
        summarize, "id long, size long, digest binary, sample array<long>"
    )


def find_hot_ngrams(
    summaries: DataFrame, n_sampled: int, band_entries: int
) -> np.ndarray:
    """The n-grams that would fill an eighth of a band alone, the least frequent first.

    Each must have a fixed share of the sample, which bounds how many there can be.
    """
    least = (
        max(band_entries // 8 // _SAMPLE_INTERVAL, n_sampled // _MAX_HOT_COLUMNS) + 1
    )
    counts = summaries.select(explode("sample").alias("gram")).groupBy("gram").count()
    table = counts.filter(col("count") >= least).toArrow()
    return table.sort_by([("count", "ascending"), ("gram", "ascending")])[
        "gram"
    ].to_numpy()


def build_matrix_rows(
    texts: DataFrame,
    representatives: DataFrame,
    similarity: SimilarityConfig,
    crowded: np.ndarray,
    n_bands: int,
) -> DataFrame:
    """The rows of those `representatives` (`id`, `size`, `copies`) that may have a partner.

    Each gets its shared `columns` in ascending order, the length `n_prefix` of the part of them
    that must meet that of any partner, and an `anchor` column that similar rows mostly agree on.
    """
    n_bands = max(n_bands, get_shuffle_partitions(texts))

    def by_column_band(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, grams, offsets in _iter_ngram_sets(
            batches, similarity, _MAP_SLICE_BYTES
        ):
            yield from _partition_by_column(
                ids, grams, offsets, crowded, n_bands
            ).to_batches()

    schema = "band int, ids binary, columns binary"
    entries = texts.mapInArrow(by_column_band, schema)
    # The bands are equally large, so they are dealt in turn; hashing would pile some up.
    dealt = entries.repartitionById(get_shuffle_partitions(texts), "band")
    shared = dealt.groupBy("band").applyInArrow(
        lambda blocks: _filter_shared_entries(blocks, crowded, n_bands), schema
    )
    wanted = representatives.withColumn(
        "band", _row_band(col("id"), n_bands).cast("int")
    )
    bands = [
        repartition_by_keys(side, "band").groupBy("band") for side in (shared, wanted)
    ]
    return (
        bands[0]
        .cogroup(bands[1])
        .applyInArrow(
            lambda blocks, rows: _assemble_rows(blocks, rows, similarity),
            "id long, size long, copies long, n_prefix long, anchor long, columns array<long>",
        )
    )


def _iter_ngram_sets(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityConfig, *slice_bytes: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Slices of documents in the order of their ids: the ids, their n-grams and the offsets."""
    for batch in batches:
        for part in iter_text_slices(batch["text"], *slice_bytes):
            documents = batch[part].sort_by("id")
            yield documents["id"].to_numpy(), *similarity.sets(documents["text"])


def _hash_sets(grams: np.ndarray, offsets: np.ndarray) -> list[bytes]:
    return [hashlib.sha256(own).digest()[:16] for own in np.split(grams, offsets[1:-1])]


def _row_band(ids, n_bands: int):
    """Spread ids of any pattern over the bands, alike for an array and for a column."""
    prime = (1 << 31) - 1
    return (ids % prime + prime) * 1_103_515_245 % prime % n_bands


def _partition_by_column(
    ids: np.ndarray,
    grams: np.ndarray,
    offsets: np.ndarray,
    crowded: np.ndarray,
    n_bands: int,
) -> pa.Table:
    """Deal entries to bands by n-gram, but those of crowded n-grams by document.

    Of equal sets only that with the smallest id can be a representative, so the others stay behind.
    """
    is_first = np.zeros(len(ids), bool)
    is_first[np.unique(_hash_sets(grams, offsets), return_index=True)[1]] = True
    owners = offsets_to_parent_indices(offsets)
    kept = is_first[owners]
    ids, grams = ids[owners[kept]], grams[kept]
    bands = ((grams.view(np.uint64) >> 32) * n_bands >> 32).view(np.int64)
    salted = find_in_sorted(np.sort(crowded), grams) >= 0
    bands[salted] = _row_band(ids[salted], n_bands)
    return _blocks(bands, ids, grams)


def _filter_shared_entries(
    blocks: pa.Table, crowded: np.ndarray, n_bands: int
) -> pa.Table:
    """Drop a band's lone entries, number its columns by frequency, and deal the rest by row."""
    ids, grams = _unpack_entries(blocks)
    distinct, column_of, counts = np.unique(
        grams, return_inverse=True, return_counts=True
    )
    is_shared = counts > 1
    classes = np.minimum(4 * np.log2(counts), _CROWDED_CLASS - 1).astype(np.int64)
    band = blocks["band"][0].as_py()
    numbers = (classes << _CLASS_SHIFT) + (band << _BAND_SHIFT) + np.cumsum(is_shared)

    at = find_in_sorted(distinct, crowded)
    numbers[at[at >= 0]] = (_CROWDED_CLASS << _CLASS_SHIFT) + np.flatnonzero(at >= 0)
    is_shared[at[at >= 0]] = True

    kept = np.flatnonzero(is_shared[column_of])
    kept = kept[np.argsort(ids[kept], kind="stable")]
    return _blocks(_row_band(ids[kept], n_bands), ids[kept], numbers[column_of[kept]])


def _assemble_rows(
    blocks: pa.Table, wanted: pa.Table, similarity: SimilarityConfig
) -> pa.Table:
    """The wanted rows of a band that share enough n-grams to link with anything."""
    wanted = wanted.sort_by("id")
    ids, columns = _unpack_entries(blocks)
    rows = find_in_sorted(wanted["id"].to_numpy(), ids)
    rows, columns = rows[rows >= 0], columns[rows >= 0]
    n_shared = np.bincount(rows, minlength=len(wanted))
    n_prefix = n_shared - similarity.least_overlap(wanted["size"].to_numpy()) + 1
    live = n_prefix > 0
    rows, columns = rows[live[rows]], columns[live[rows]]
    columns = columns[np.lexsort((columns, rows))]
    offsets = counts_to_offsets(n_shared[live])
    anchors = [
        _select_anchor_column(columns[start:end])
        for start, end in zip(offsets, offsets[1:])
    ]
    return pa.table(
        {
            **{name: wanted[name].filter(live) for name in ("id", "size", "copies")},
            "n_prefix": n_prefix[live],
            "anchor": pa.array(anchors, pa.int64()),
            "columns": list_array(columns, offsets),
        }
    )


def _select_anchor_column(columns: np.ndarray) -> int:
    """The lowest-hashing column among those about as frequent as the row's median one.

    That leaves out both a near copy's own edits and the boilerplate that it shares with strangers.
    """
    classes = columns >> _CLASS_SHIFT
    typical = columns[np.abs(classes - classes[len(classes) // 2]) <= 4]
    return typical[scrambled(typical).argmin()]


def _blocks(bands: np.ndarray, ids: np.ndarray, columns: np.ndarray) -> pa.Table:
    """One row per band with its entries. Ids ascend, so their differences are stored."""
    order = np.argsort(
        bands.astype(np.min_scalar_type(bands.max(initial=0))), kind="stable"
    )
    bands, ids, columns = bands[order], ids[order], columns[order]
    runs = run_slices(bands)
    return pa.table(
        {
            "band": pa.array([bands[run.start] for run in runs], pa.int32()),
            "ids": pa.array(
                [_pack_int64(np.diff(ids[run], prepend=0)) for run in runs], pa.binary()
            ),
            "columns": pa.array(
                [_pack_int64(columns[run]) for run in runs], pa.binary()
            ),
        }
    )


def _unpack_entries(blocks: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The ids and columns of all the entries in some blocks."""
    nothing = np.empty(0, np.int64)
    ids = [np.cumsum(_unpack_int64(block.as_py())) for block in blocks["ids"]]
    columns = [_unpack_int64(block.as_py()) for block in blocks["columns"]]
    return np.concatenate([nothing, *ids]), np.concatenate([nothing, *columns])


def _pack_int64(values: np.ndarray) -> bytes:
    """The values' lowest bytes, then their second bytes and so on, which the shuffle compresses."""
    return values.view(np.uint8).reshape(-1, 8).tobytes(order="F")


def _unpack_int64(data: bytes) -> np.ndarray:
    return np.frombuffer(data, np.uint8).reshape(8, -1).ravel(order="F").view(np.int64)
