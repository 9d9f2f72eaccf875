"""Parquet tables that support incremental appends and upserts.

Each batch is written to its own numbered directory and is committed once Spark writes the
`_SUCCESS` marker. Write cost is therefore proportional to the batch size, an interrupted write
leaves the table unchanged, and a replayed batch ID is ignored.

Most rows are stored in a snapshot bucketed by the table's first column. Every file is sorted by
that column and uses small Parquet pages. Small lookups prune buckets and pages, then broadcast the
keys. Lookups too large to broadcast partition the keys to match the buckets. Neither strategy
shuffles the snapshot.
"""

import functools
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, max_by

from tastemill.plans.limits import (
    BROADCAST_BYTES,
    BUCKET_BYTES,
    KEY_ROWS,
    LOOKUP_SCAN_BYTES,
)
from tastemill.plans.scratch import materialize_with_count
from tastemill.sources import filesystem
from tastemill.sources.buckets import BucketedFolder

_BATCH = "batch"
_SNAPSHOT = "snapshot"

_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": 2_000}
# Maximum number of range predicates a lookup pushes down. Above this, the closest ranges are merged.
_MAX_PUSHED_RANGES = 256
# Estimated broadcast size of one key column value.
_KEY_BYTES = 16


@dataclass(frozen=True)
class IncrementalTable:
    """An incremental table at `path`. With `keys`, batches are upserted, and keys must be non-null
    and unique within each batch. Without `keys`, the table is append-only.

    Every `compact_every` batches, the table is compacted into one snapshot to keep reads cheap.
    A large table is compacted sooner if its batches exceed the snapshot in size, as after an
    initial load. Directories older than the latest snapshot are ignored but never deleted here.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str] = ()
    compact_every: int | None = 32

    def next_batch(self) -> int:
        """Return the batch ID following the last committed batch or snapshot."""
        return max(self._complete(_BATCH) + self._complete(_SNAPSHOT), default=-1) + 1

    def write(self, batch: int, df: DataFrame) -> bool:
        """Write `df` as the given batch. Skip it and return False if it is already committed."""
        if batch < self.next_batch():
            return False
        if self.compact_every and batch:
            self._compact_if_due(batch - 1)
        self._store(df, self._folder(_BATCH, batch))
        if self.next_batch() != batch + 1:
            raise RuntimeError(
                f"{self.path} needs a committer that writes _SUCCESS markers"
            )
        return True

    def combine(self, batch: int, deltas: DataFrame, **agg_overrides: Column) -> bool:
        """Aggregate `deltas` with the existing rows by key and upsert the results as the batch.

        Columns are summed unless `agg_overrides` specifies a different aggregate.
        """
        value_cols = [name for name in deltas.columns if name not in self.keys]
        agg_exprs = [
            agg_overrides.get(name, F.sum(name)).alias(name) for name in value_cols
        ]
        existing = self.lookup(deltas, before=batch)
        return self.write(
            batch, deltas.unionByName(existing).groupBy(*self.keys).agg(*agg_exprs)
        )

    def read_batch(self, batch: int) -> DataFrame:
        """Return the rows written by a single batch."""
        return self._scan([self._folder(_BATCH, batch)])

    def read(self, before: int | None = None) -> DataFrame:
        """Return the current rows, or the table's state before the given batch."""
        folders = self._live_folders(before)
        if not self.keys or len(folders) <= 1:
            return self._scan(folders)
        # Deduplicate only the changes. The base holds most rows and just needs an anti join.
        base, *deltas = (self._scan([path]) for path in folders)
        changes = _union_with_index(deltas)
        return base.join(changes, list(self.keys), "left_anti").unionByName(
            self._newest(changes)
        )

    def lookup(self, keys_df: DataFrame, before: int | None = None) -> DataFrame:
        """Return the rows matching `keys_df`, optionally from the state before the given batch.

        Joins on the key columns present in `keys_df`, or on the table's first column if none are.
        """
        folders = self._live_folders(before)
        if not folders:
            return self._empty()
        path_groups = (
            [[path] for path in folders] if self.keys else [folders[:1], folders[1:]]
        )
        base, *deltas = map(self._scan, path_groups)
        bucket_col = base.columns[0]
        range_filter = lit(True)
        join_keys = [key for key in self.keys if key in keys_df.columns] or [bucket_col]
        if self._bytes(folders) > LOOKUP_SCAN_BYTES.of(base):
            keys_df, n_keys = materialize_with_count(
                keys_df.select(*join_keys).distinct()
            )
            snapshot = BucketedFolder.open(self.spark, folders[0], base.schema)
            if n_keys * len(join_keys) * _KEY_BYTES <= BROADCAST_BYTES.of(base):
                base = snapshot.files_holding(keys_df) if snapshot else base
                values = np.unique(
                    keys_df.select(bucket_col).dropna().toArrow()[bucket_col]
                )
                range_filter, keys_df = _build_range_filter(
                    bucket_col, _compute_covering_ranges(values)
                ), broadcast(keys_df)
            # A key set that would overload the per-bucket tasks is about as large as the table.
            elif snapshot and n_keys <= snapshot.n_buckets * KEY_ROWS.of(base):
                base = snapshot.matching(keys_df)
        matched = (
            _union_with_index([base, *deltas])
            .filter(range_filter)
            .join(keys_df, join_keys, "left_semi")
        )
        return self._newest(matched) if self.keys else matched.drop("_batch")

    def _compact_if_due(self, last_batch: int) -> None:
        folders = self._live_folders(None)
        snapshots = self._complete(_SNAPSHOT)
        n_bytes = self._bytes(folders)
        empty = self._empty()
        snapshot_bytes = self._bytes(folders[:1]) if snapshots else 0
        has_large_deltas = n_bytes - snapshot_bytes > max(
            snapshot_bytes, LOOKUP_SCAN_BYTES.of(empty)
        )
        if (
            has_large_deltas
            or last_batch - max(snapshots, default=0) >= self.compact_every
        ):
            path = self._folder(_SNAPSHOT, last_batch)
            n_buckets = n_bytes // BUCKET_BYTES.of(empty)
            BucketedFolder.write(
                self.read()[empty.columns], path, n_buckets + 1, _SMALL_PAGE_OPTIONS
            )

    def _store(self, df: DataFrame, folder: str) -> None:
        schema = self._empty().schema
        typed_df = df.select(
            *[col(field.name).cast(field.dataType) for field in schema]
        )
        writer = typed_df.sortWithinPartitions(schema.names[0]).write.mode("overwrite")
        writer.options(**_SMALL_PAGE_OPTIONS).parquet(folder)

    def _live_folders(self, before: int | None) -> list[str]:
        end = self.next_batch() if before is None else before
        snapshot = max((n for n in self._complete(_SNAPSHOT) if n < end), default=-1)
        batches = [
            self._folder(_BATCH, n)
            for n in self._complete(_BATCH)
            if snapshot < n < end
        ]
        return (
            batches if snapshot < 0 else [self._folder(_SNAPSHOT, snapshot), *batches]
        )

    def _bytes(self, folders: list[str]) -> int:
        return sum(filesystem.size(self.spark, path) for path in folders)

    def _newest(self, versioned_df: DataFrame) -> DataFrame:
        value_cols = [
            name for name in versioned_df.columns if name not in (*self.keys, "_batch")
        ]
        latest_values = [max_by(name, "_batch").alias(name) for name in value_cols]
        return versioned_df.groupBy(*self.keys).agg(*latest_values)

    def _folder(self, kind: str, batch: int) -> str:
        return f"{self.path}/{kind}-{batch:09d}"

    def _complete(self, kind: str) -> list[int]:
        markers = filesystem.glob(self.spark, f"{self.path}/{kind}-*/_SUCCESS")
        return sorted(
            int(marker.split("/")[-2].removeprefix(f"{kind}-")) for marker in markers
        )

    def _scan(self, folders: list[str]) -> DataFrame:
        reader = self.spark.read.schema(self.schema).option("recursiveFileLookup", True)
        return reader.parquet(*folders) if folders else self._empty()

    def _empty(self) -> DataFrame:
        # limit(0) tells the optimizer that the relation is empty, so it can eliminate joins with it.
        return self.spark.createDataFrame([], self.schema).limit(0)


def _union_with_index(dfs: list[DataFrame]) -> DataFrame:
    indexed_dfs = [df.withColumn("_batch", lit(i)) for i, df in enumerate(dfs)]
    return functools.reduce(DataFrame.union, indexed_dfs)


def _compute_covering_ranges(values: np.ndarray) -> list[tuple]:
    """Cover ascending values with a bounded set of ranges, splitting numbers at the largest gaps."""
    if not len(values):
        return []
    gaps = (
        np.diff(values.astype(float))
        if values.dtype != object
        else np.ones(len(values) - 1)
    )
    split_indices = (
        np.sort(np.argsort(-gaps, kind="stable")[: _MAX_PUSHED_RANGES - 1]) + 1
    )
    return [tuple(chunk[[0, -1]].tolist()) for chunk in np.split(values, split_indices)]


def _build_range_filter(col_name: str, ranges: list[tuple]) -> Column:
    """Build a balanced OR tree of ranges. Parquet would prune an IN list only by its min and max."""
    if len(ranges) <= 1:
        return col(col_name).between(*ranges[0]) if ranges else lit(False)
    middle = len(ranges) // 2
    return _build_range_filter(col_name, ranges[:middle]) | _build_range_filter(
        col_name, ranges[middle:]
    )
