"""Exact top-k vector search, pruned with multi-resolution segment statistics.

Two vectors split into segments of m components, with means u and standard deviations s, satisfy

    squared distance >= m * sum((u1 - u2)^2 + (s1 - s2)^2)

(Hwang, Han and Ahn, 2012). Subtracting their squared norms turns this into an upper bound on their
inner product. Pairs are checked against the bounds from coarse to fine (longest segments first),
and only those that could still enter a query's top k are scored exactly.
"""

import functools
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, floor, forall, lit, transform, when
from pyspark.sql.types import IntegralType

from tastemill.llm.arrays import flatten_lists, concat_ranges, run_slices
from tastemill.llm.frames import deduplicate_by_id
from tastemill.plans.ordering import top_k
from tastemill.plans.scratch import materialize, materialize_with_metrics
from tastemill.plans.skew import hash_shard, get_shuffle_partitions

Metric = Literal["inner_product", "squared_distance"]

# Number of candidates and queries compared per step. Query thresholds are updated between steps.
_STEP_CANDIDATES, _STEP_QUERIES = 1_024, 128
# Target minimum of candidates per task, as thresholds only start pruning after the first steps.
_TASK_CANDIDATES = 8_192
# Tolerance for rounding errors that understate a bound, relative to the sum of two squared norms.
_ROUNDING = 1e-9


def is_finite_vector(vector: Column) -> Column:
    """Return whether a vector is non-null and has only finite components."""
    return forall(vector, lambda x: F.abs(x.cast("double")) < float("inf")).eqNullSafe(
        True
    )


def quantize(vector: Column, scale: int) -> Column:
    """Quantize each component to floor(`scale` * x). Null or non-finite vectors become null."""
    quantized = transform(vector, lambda x: floor(x.cast("double") * scale))
    return when(is_finite_vector(vector), quantized)


def find_top_matches(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    metric: Metric = "inner_product",
    exclude_own_id: bool = True,
    segment_lengths: Sequence[int] = (16, 4, 2),
    block_components: int = 1 << 21,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return each query's top `k` candidates as `query_id`, 1-based `rank`, `match_id` and `score`.

    Candidates are ranked by highest inner product or lowest squared distance, with ties broken by
    smaller id. A query with fewer than `k` candidates gets all of them. Integer vectors have exact
    integer scores, and a score that could overflow 64 bits raises an error. Shorter vectors are
    zero-padded.

    Candidates are repartitioned once and not shuffled again. Queries are sent to the tasks in
    blocks of about `block_components` vector components, and each task emits its local top `k` per
    query.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Rows are
    deduplicated by id, keeping the greatest vector. Other columns are ignored, and the result is
    empty if either input is empty.
    """
    if k < 1 or min(segment_lengths, default=0) < 1:
        raise ValueError("k and the segment lengths must be positive")
    if metric not in ("inner_product", "squared_distance"):
        raise ValueError(f"unknown metric {metric!r}")
    element_types = [
        df.schema[vector_col].dataType.elementType for df in (queries, candidates)
    ]
    value_type = (
        "long"
        if all(isinstance(dtype, IntegralType) for dtype in element_types)
        else "double"
    )
    query_vectors, query_metrics = _stored_vectors(
        queries, id_col, vector_col, value_type
    )
    candidate_vectors, candidate_metrics = _stored_vectors(
        candidates, id_col, vector_col, value_type
    )
    by_distance = metric == "squared_distance"
    width = max(query_metrics["width"] or 1, candidate_metrics["width"] or 1)
    search = _BlockSearch(k, width, by_distance, exclude_own_id, tuple(segment_lengths))
    n_tasks = min(
        candidate_metrics["n_rows"] // _TASK_CANDIDATES + 1,
        get_shuffle_partitions(candidate_vectors),
    )
    n_blocks = query_metrics["n_rows"] * width // block_components + 1
    candidate_vectors = candidate_vectors.repartition(n_tasks)
    if n_blocks > 1:
        candidate_vectors = materialize(candidate_vectors).coalesce(n_tasks)

    def search_block(block_id: int) -> DataFrame:
        query_block = query_vectors.filter(
            hash_shard(lit(n_blocks), "id") == block_id
        ).toArrow()
        schema = f"id long, match_id long, value {value_type}"
        local_matches = candidate_vectors.mapInArrow(
            functools.partial(search.run, query_block), schema
        )
        return materialize(
            top_k(local_matches, ["id"], [desc("value"), "match_id"], k, "rank")
        )

    top_matches = functools.reduce(DataFrame.union, map(search_block, range(n_blocks)))
    score = 0 - col("value") if by_distance else col("value")
    return top_matches.select(
        col("id").alias("query_id"), "rank", "match_id", score.alias("score")
    )


def _stored_vectors(
    rows: DataFrame, id_col: str, vector_col: str, element_type: str
) -> tuple[DataFrame, dict]:
    """Materialize the valid, deduplicated vectors, with their row count and maximum dimension."""
    vectors = rows.filter(
        col(id_col).isNotNull() & is_finite_vector(col(vector_col))
    ).select(
        col(id_col).cast("long").alias("id"),
        col(vector_col).cast(f"array<{element_type}>").alias("vector"),
    )
    return materialize_with_metrics(
        deduplicate_by_id(vectors, "id", "vector"),
        n_rows=count("*"),
        width=F.max(F.size("vector")),
    )


def segment_statistics(vectors: np.ndarray, length: int) -> np.ndarray:
    """Return each segment's mean and standard deviation, scaled so that the inner product of two
    result rows is an upper bound on that of the original vectors."""
    padded = np.pad(
        vectors.astype(np.float64), [(0, 0), (0, -vectors.shape[1] % length)]
    )
    segments = padded.reshape(len(vectors), -1, length)
    return np.sqrt(length) * np.hstack([segments.mean(axis=2), segments.std(axis=2)])


class _VectorBlock:
    """A block of vectors with their ids, squared norms and segment statistics at each level."""

    def __init__(
        self, rows: pa.Table, width: int, segment_lengths: Sequence[int]
    ) -> None:
        values, offsets = flatten_lists(rows["vector"])
        self.ids = rows["id"].to_numpy()
        self.values = np.zeros((len(rows), width), values.dtype)
        self.values[np.arange(width) < np.diff(offsets)[:, None]] = values
        self.squares = np.square(self.values, dtype=np.float64).sum(axis=1)
        self.levels = [
            segment_statistics(self.values, length) for length in segment_lengths
        ]


class _TopKMatches:
    """Running top `k` candidates for each query in a block."""

    def __init__(self, queries: _VectorBlock, k: int) -> None:
        self.queries, self._k = queries, k
        self.to_beat = np.full(len(queries.ids), -np.inf)
        self._owners, self._matches = np.empty((2, 0), np.int64)
        self._values = np.empty(0, queries.values.dtype)
        # Index of each query's k-th best match, or -1 while it has fewer than k.
        self._last = np.full(len(queries.ids), -1)

    def offer(
        self, query_indices: np.ndarray, match_ids: np.ndarray, values: np.ndarray
    ) -> None:
        """Merge scored pairs into each query's top k and update the pruning thresholds."""
        accepted = np.flatnonzero(values >= self.to_beat[query_indices])
        if len(self._values):
            kth = self._last[query_indices[accepted]]
            loses_tie = (values[accepted] == self._values[kth]) & (
                match_ids[accepted] > self._matches[kth]
            )
            accepted = accepted[(kth < 0) | ~loses_tie]
        query_indices = np.concatenate([self._owners, query_indices[accepted]])
        match_ids = np.concatenate([self._matches, match_ids[accepted]])
        values = np.concatenate([self._values, values[accepted]])
        ranks = concat_ranges(1, np.bincount(query_indices))
        top = np.lexsort((match_ids, -values, query_indices))[ranks <= self._k]
        self._owners, self._matches, self._values = (
            query_indices[top],
            match_ids[top],
            values[top],
        )
        kth = np.flatnonzero(ranks[ranks <= self._k] == self._k)
        self._last[self._owners[kth]], self.to_beat[self._owners[kth]] = (
            kth,
            self._values[kth],
        )

    def rows(self) -> pa.RecordBatch:
        """Return the current top-k pairs as a record batch."""
        columns = [self.queries.ids[self._owners], self._matches, self._values]
        return pa.record_batch(columns, ["id", "match_id", "value"])


@dataclass(frozen=True)
class _BlockSearch:
    """Per-task top-k search. A pair's `value` is its inner product or negated squared distance."""

    k: int
    width: int
    by_distance: bool
    exclude_own_id: bool
    segment_lengths: Sequence[int]

    def run(
        self, probes: pa.Table, targets: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Return the top k candidates in `targets` for each query in `probes`. Pruning thresholds
        carry over between steps."""
        accumulators = [
            _TopKMatches(query_block, self.k)
            for query_block in self._steps(probes, _STEP_QUERIES)
        ]
        for candidates in (
            block for batch in targets for block in self._steps(batch, _STEP_CANDIDATES)
        ):
            for acc in accumulators:
                mask = _filter_by_bounds(
                    acc.queries, candidates, acc.to_beat, self.by_distance
                )
                if self.exclude_own_id:
                    mask &= acc.queries.ids[:, None] != candidates.ids
                rows = np.repeat(np.arange(len(mask)), mask.sum(axis=1))
                columns = np.flatnonzero(mask) - rows * mask.shape[1]
                values = _exact_values(
                    acc.queries, candidates, rows, columns, self.by_distance
                )
                acc.offer(rows, candidates.ids[columns], values)
        return (acc.rows() for acc in accumulators)

    def _steps(
        self, rows: pa.Table | pa.RecordBatch, size: int
    ) -> Iterator[_VectorBlock]:
        for start in range(0, len(rows), size):
            yield _VectorBlock(
                rows.slice(start, size), self.width, self.segment_lengths
            )


def _filter_by_bounds(
    queries: _VectorBlock,
    candidates: _VectorBlock,
    thresholds: np.ndarray,
    by_distance: bool,
) -> np.ndarray:
    """Return a mask of the query-candidate pairs that pass the bound at every level. Finer levels
    skip candidates that are already pruned for all queries."""
    if by_distance:
        squared_norm_sums = queries.squares[:, None] + candidates.squares
        min_products = (
            thresholds[:, None] + squared_norm_sums
        ) / 2 - _ROUNDING * squared_norm_sums
    else:
        min_products = (
            thresholds - _ROUNDING * (queries.squares + candidates.squares.max())
        )[:, None]
    mask = np.ones((len(queries.ids), len(candidates.ids)), bool)
    min_products = np.broadcast_to(min_products, mask.shape)
    for query_stats, candidate_stats in zip(queries.levels, candidates.levels):
        is_active = mask.any(axis=0)
        columns = slice(None) if is_active.all() else np.flatnonzero(is_active)
        mask[:, columns] &= (
            query_stats @ candidate_stats[columns].T >= min_products[:, columns]
        )
    return mask


def _exact_values(
    queries: _VectorBlock,
    targets: _VectorBlock,
    rows: np.ndarray,
    columns: np.ndarray,
    by_distance: bool,
) -> np.ndarray:
    """Score the given pairs exactly. Identical vectors get identical values in any block."""
    values = np.empty(len(rows), queries.values.dtype)
    magnitude_bound = 2 * (queries.squares.max() + targets.squares.max())
    if values.dtype == np.int64 and magnitude_bound < 2.0**53:
        # These integers are exact in float64, so score many pairs with one matrix multiplication.
        if 16 * len(rows) > len(queries.ids) * len(targets.ids):
            scores = queries.values.astype(np.float64) @ targets.values.T.astype(
                np.float64
            )
            if by_distance:
                scores = 2 * scores - queries.squares[:, None] - targets.squares
            return scores.take(rows * len(targets.ids) + columns).astype(np.int64)
    elif values.dtype == np.int64:
        query_norms = np.sqrt(queries.squares)[rows]
        target_norms = np.sqrt(targets.squares)[columns]
        if (
            (query_norms + target_norms) ** 2
            if by_distance
            else query_norms * target_norms
        ).max(initial=0) >= 2.0**63:
            raise ValueError(
                "a score could overflow 64 bits; pass the vectors as doubles"
            )
    for query_slice in run_slices(rows):
        query = queries.values[rows[query_slice.start]]
        candidates = targets.values[columns[query_slice]]
        if by_distance:
            candidates -= query
            values[query_slice] = -np.einsum("ij,ij->i", candidates, candidates)
        else:
            values[query_slice] = np.einsum("ij,j->i", candidates, query)
    return values
