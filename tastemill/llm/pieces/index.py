"""Vectorized lookup of substrings in a piece vocabulary."""

from collections.abc import Mapping

import numpy as np

# Odd base of the polynomial hash used for string keys, computed modulo 2^64.
KEY_BASE = 0x9E3779B97F4A7C15

NO_PIECE = -1

_DIRECTORY_BITS = 18
_KEY_MASK = (1 << 64) - 1


def key_of(text: str) -> int:
    """Compute a string's hash key, equivalent to calling `extend_keys` for each character."""
    key = 0
    for character in text:
        key = (key + ord(character) + 1) * KEY_BASE & _KEY_MASK
    return key


def extend_keys(keys: np.ndarray, code_points: np.ndarray) -> np.ndarray:
    """Return the hash keys after appending one character to each string."""
    return (keys + (code_points + 1)) * KEY_BASE


class PieceIndex:
    """Sorted piece hash keys, with a directory of bucket offsets indexed by the top key bits."""

    def __init__(self, ids: Mapping[str, int]) -> None:
        keys = np.array([*map(key_of, ids), _KEY_MASK], np.uint64)
        order = np.argsort(keys)
        self._keys = keys[order]
        self._ids = np.array([*ids.values(), NO_PIECE], np.int32)[order]
        bucket_min_keys = np.arange(1 << _DIRECTORY_BITS, dtype=np.uint64) << (
            64 - _DIRECTORY_BITS
        )
        self._directory = np.searchsorted(self._keys, bucket_min_keys).astype(np.int32)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Return the piece id for each key, or `NO_PIECE` if it is not found."""
        queries = keys.ravel()
        pos = self._directory[
            (queries >> (64 - _DIRECTORY_BITS)).view(np.int64)
        ].astype(np.int64)
        pending = np.flatnonzero(self._keys[pos] < queries)
        while len(pending):
            pos[pending] += 1
            pending = pending[self._keys[pos[pending]] < queries[pending]]
        return np.where(self._keys[pos] == queries, self._ids[pos], NO_PIECE).reshape(
            keys.shape
        )
