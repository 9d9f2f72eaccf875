"""Multiply the incidence matrix by its transpose, one tile (pair of row blocks) at a time.

Rows are assigned to blocks by anchor, so most overlaps fall in diagonal tiles. Two rows can only
match if they pass the prefix and size filters (Bayardo, Ma and Srikant, 2007), so a row is sent
only to the tiles in which it has a candidate match. Each task counts all overlaps of its tile in a
matrix, and pairs are only materialized as rows on request.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_set,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    when,
    xxhash64,
)

from tastemill.llm.arrays import (
    bounded_slices,
    flatten_lists,
    counts_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
)
from tastemill.llm.frames import with_group_aggregates
from tastemill.llm.jaccard.shingles import SimilarityConfig
from tastemill.plans.groups import map_groups
from tastemill.plans.scratch import materialize, materialize_with_metrics
from tastemill.plans.skew import hash_shard, get_shuffle_partitions

# Row budget per block, even for very short rows; this bounds the size of a tile's count matrix.
_BLOCK_ROWS = 1_024
# Columns that contribute to more than 1 / _DENSE_THRESHOLD of a tile's cells use dense matmul.
_DENSE_THRESHOLD = 256
_PANEL_COLUMNS = 1_024
_PAIR_BATCH_SIZE = 1 << 20


@dataclass(frozen=True)
class TileLinks:
    """A tile's matching pairs: indices `first` and `second` into `rows`, and their `overlaps`."""

    rows: pa.Table
    first: np.ndarray
    second: np.ndarray
    overlaps: np.ndarray


def map_tiles(
    rows: DataFrame,
    similarity: SimilarityConfig,
    block_entries: int,
    func: Callable[[TileLinks], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply `func` to each tile's matching row pairs. Every pair appears in exactly one tile."""
    weight = greatest(F.size("columns"), lit(block_entries // _BLOCK_ROWS))
    rows, metrics = materialize_with_metrics(
        rows.withColumn("weight", weight), total=F.sum("weight")
    )
    n_blocks = max(
        -(-(metrics["total"] or 0) // block_entries), get_shuffle_partitions(rows)
    )
    prefix = F.slice("columns", 1, col("n_prefix").cast("int")).alias("prefix")
    prefixes = rows.select("id", "size", "anchor", "weight", prefix)
    assignments = materialize(
        with_group_aggregates(prefixes, "anchor", "id", load=F.sum("weight")).select(
            "id",
            "size",
            "prefix",
            _assign_block(block_entries, n_blocks).alias("block"),
        )
    )
    replicated = rows.select("id", "size", "copies", "columns").join(
        _route_to_candidate_blocks(assignments, similarity), "id"
    )
    tiles = replicated.withColumns(
        {"low": least("block", "to"), "high": greatest("block", "to")}
    )
    return map_groups(
        tiles,
        ["low", "high"],
        lambda tile: func(_find_tile_links(tile, similarity)),
        schema,
    )


def _assign_block(block_entries: int, n_blocks: int) -> Column:
    """Hash small anchor groups into `n_blocks` shared blocks; salt large ones over extra blocks."""
    salt = hash_shard(ceil(col("load") / block_entries), "id")
    shared_block = pmod(xxhash64("anchor"), lit(n_blocks))
    is_small = col("load") <= block_entries // 8
    return when(is_small, shared_block).otherwise(xxhash64("anchor", salt))


def _route_to_candidate_blocks(
    assignments: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each row's `id` and `block` with every block `to` that may contain a match for it.

    A cluster of near-duplicates shares the same prefix columns, so the join is salted by block.
    A column's per-block statistics are replicated only for the salts that occur in that column.
    """
    n_salts = lit(get_shuffle_partitions(assignments))
    entries = assignments.select(
        "id", "size", "block", explode("prefix").alias("column")
    )
    block_stats = entries.groupBy("column", col("block").alias("to")).agg(
        count("*").alias("n_rows"),
        F.min("size").alias("least"),
        F.max("size").alias("most"),
    )
    salts = collect_set(hash_shard(n_salts, "to")).over(Window.partitionBy("column"))
    block_stats = block_stats.withColumn("salt", salts).withColumn(
        "salt", explode("salt")
    )
    size = col("size")
    return (
        entries.withColumn("salt", hash_shard(n_salts, "block"))
        .join(block_stats, ["column", "salt"])
        .filter((col("to") != col("block")) | (col("n_rows") > 1))
        .filter(
            similarity.reaches(size, col("least"))
            & similarity.reaches(col("most"), size)
        )
        .select("id", "block", "to")
        .distinct()
    )


def _find_tile_links(tile: pa.Table, similarity: SimilarityConfig) -> TileLinks:
    block, low, high = (tile[name].to_numpy() for name in ("block", "low", "high"))
    left = np.flatnonzero(block == low)
    right = np.flatnonzero(block == high)
    overlaps = overlap_counts(tile["columns"].take(left), tile["columns"].take(right))
    sizes = tile["size"].to_numpy()
    is_match = similarity.reaches(overlaps, sizes[left, None] + sizes[right] - overlaps)
    first, second = np.nonzero(np.triu(is_match, 1) if low[0] == high[0] else is_match)
    return TileLinks(tile, left[first], right[second], overlaps[first, second])


def overlap_counts(left: pa.ChunkedArray, right: pa.ChunkedArray) -> np.ndarray:
    """Compute `left @ right.T` for sparse binary matrices whose rows are lists of column ids.

    Rare columns increment the count of each row pair that shares them. Frequent columns are
    multiplied as dense panels, which keeps large clusters of near-duplicates cheap.
    """
    (left_columns, left_offsets), (right_columns, right_offsets) = flatten_lists(
        left
    ), flatten_lists(right)
    distinct, inverse = np.unique(
        np.concatenate([left_columns, right_columns]), return_inverse=True
    )
    left_columns, right_columns = np.split(inverse, [len(left_columns)])
    left_rows = offsets_to_parent_indices(left_offsets)
    right_rows = offsets_to_parent_indices(right_offsets)
    n_left = np.bincount(left_columns, minlength=len(distinct))
    n_right = np.bincount(right_columns, minlength=len(distinct))
    counts = np.zeros((len(left), len(right)), np.int64)

    is_dense = (n_left * n_right - 1) * _DENSE_THRESHOLD > counts.size
    panel_ids, panel_columns = np.divmod(
        np.where(is_dense, np.cumsum(is_dense) - 1, -1), _PANEL_COLUMNS
    )

    def build_panel(
        panel_id: int, n_rows: int, rows: np.ndarray, columns: np.ndarray
    ) -> np.ndarray:
        in_panel = panel_ids[columns] == panel_id
        matrix = np.zeros((n_rows, np.count_nonzero(panel_ids == panel_id)), np.float32)
        matrix[rows[in_panel], panel_columns[columns[in_panel]]] = 1
        return matrix

    for panel_id in range(panel_ids.max(initial=-1) + 1):
        left_panel = build_panel(panel_id, len(left), left_rows, left_columns)
        right_panel = build_panel(panel_id, len(right), right_rows, right_columns)
        counts += (left_panel @ right_panel.T).astype(np.int64)

    postings = right_rows[np.argsort(right_columns)]
    posting_offsets = counts_to_offsets(n_right)
    is_sparse = ~is_dense[left_columns]
    rows = left_rows[is_sparse]
    columns = left_columns[is_sparse]
    for batch in bounded_slices(n_right[columns], _PAIR_BATCH_SIZE):
        n_pairs = n_right[columns[batch]]
        paired_rows = postings[concat_ranges(posting_offsets[columns[batch]], n_pairs)]
        flat_indices = np.repeat(rows[batch], n_pairs) * len(right) + paired_rows
        counts += np.bincount(flat_indices, minlength=counts.size).reshape(counts.shape)
    return counts
