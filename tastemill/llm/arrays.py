"""Vectorized NumPy and Arrow helpers shared by several operators."""

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text that a task processes at once. Temporary arrays use about 20x as much memory.
SLICE_BYTES = 2 << 20


def scrambled(values: np.ndarray) -> np.ndarray:
    """Hash integers to 64-bit values with the bijective SplitMix64 finalizer."""
    values = values.astype(np.uint64)
    values ^= values >> 30
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[starts[i], starts[i] + counts[i])`."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the rows that differ from the previous row. The first row is always True."""
    mask = np.zeros(len(columns[0]), bool)
    mask[:1] = True
    for values in columns:
        mask[1:] |= values[1:] != values[:-1]
    return mask


def run_slices(values: np.ndarray) -> list[slice]:
    """Return one slice for each run of equal values."""
    bounds = [*np.flatnonzero(is_run_start(values)).tolist(), len(values)]
    return list(itertools.starmap(slice, itertools.pairwise(bounds)))


def bounded_slices(sizes: np.ndarray, limit: int) -> list[slice]:
    """Return consecutive slices that each total less than `limit`, excluding their last element."""
    return run_slices(counts_to_offsets(sizes)[:-1] // limit)


def iter_text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of about `max_bytes` each, without splitting any text.

    Workers are reused across stages, so memory that NumPy and Arrow have freed but still hold is
    released to the OS before and after each batch.
    """
    _release_freed_memory()
    yield from bounded_slices(pc.binary_length(texts).to_numpy(), max_bytes)
    _release_freed_memory()


def _release_freed_memory() -> None:
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def find_in_sorted(sorted_array: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in an ascending array, or -1 if it is not found."""
    if not len(sorted_array):
        return np.full(len(values), -1)
    indices = np.minimum(np.searchsorted(sorted_array, values), len(sorted_array) - 1)
    return np.where(sorted_array[indices] == values, indices, -1)


def flatten_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of `texts` and their offsets. Texts must be non-null."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from `data` and `offsets`, without copying `data`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat `values` and `offsets`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values of `lists` and their offsets. The input must have no nulls."""
    return pc.list_flatten(lists).to_numpy(), counts_to_offsets(
        pc.list_value_length(lists).to_numpy()
    )
