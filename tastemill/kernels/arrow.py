"""Helpers for converting a group's rows between Arrow and NumPy."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa


def column_to_numpy(table: pa.Table, name: str) -> np.ndarray:
    """Convert a scalar column to a 1-D array."""
    return table[name].to_numpy()


def column_to_matrix(table: pa.Table, name: str) -> np.ndarray:
    """Convert a column of equal-length arrays to a float matrix with one row per array."""
    values = table[name].combine_chunks().flatten().to_numpy()
    return values.reshape(table.num_rows, -1).astype(np.float64)


def build_keyed_table(
    group: pa.Table, keys: Sequence[str], **columns: np.ndarray | pa.Array
) -> pa.Table:
    """Build a result table from `columns`, repeating the group's `keys` on every row."""
    first_row = np.zeros(len(next(iter(columns.values()))), dtype=np.int64)
    return pa.table({**{key: group[key].take(first_row) for key in keys}, **columns})
