"""Apply a model's text normalization rules, such as NFKC, before tokenization.

The model file stores the rules as a double-array trie of byte strings (Aoe, 1989), followed by
their null-terminated replacements.
"""

import numpy as np
import pyarrow as pa

from tastemill.llm.arrays import (
    binary_array,
    flatten_texts,
    counts_to_offsets,
    concat_ranges,
)

# Each trie block holds 256 four-byte units.
_BLOCK_BYTES = 1_024


class CharacterMap:
    """Normalizes text from left to right, always applying the longest matching rule."""

    def __init__(self, serialized: bytes) -> None:
        trie_size = int.from_bytes(serialized[:4], "little")
        if not 0 < trie_size < len(serialized) - 4 or trie_size % _BLOCK_BYTES:
            raise ValueError("the model's normalization rules are damaged")
        units = np.frombuffer(serialized, "<u4", trie_size // 4, offset=4).astype(
            np.int64
        )
        self._labels = units & 0x800000FF
        self._ends_rule = units & 0x100 > 0
        self._children = np.arange(len(units)) ^ (
            units >> 10 << np.where(units & 0x200, 8, 0)
        )
        self._replacement_starts = units & 0x7FFFFFFF
        self._replacements = np.frombuffer(serialized, np.uint8, offset=4 + trie_size)
        self._replacement_ends = np.flatnonzero(self._replacements == 0)

    def apply(self, texts: pa.Array) -> pa.Array:
        """Normalize an array of non-null texts."""
        data, offsets = flatten_texts(texts)
        starts, ends, repl_starts = self._matches(data, offsets)
        repl_ends = self._replacement_ends[
            np.searchsorted(self._replacement_ends, repl_starts)
        ]
        # Interleave unchanged input segments with replacements.
        seg_starts, seg_ends = np.empty((2, 2 * len(starts) + 1), np.int64)
        seg_starts[::2], seg_ends[::2] = np.append(0, ends), np.append(
            starts, len(data)
        )
        seg_starts[1::2], seg_ends[1::2] = (
            len(data) + repl_starts,
            len(data) + repl_ends,
        )
        normalized = np.concatenate([data, self._replacements])[
            concat_ranges(seg_starts, seg_ends - seg_starts)
        ]
        offset_shifts = counts_to_offsets((repl_ends - repl_starts) - (ends - starts))
        new_offsets = offsets + offset_shifts[np.searchsorted(starts, offsets)]
        return binary_array(normalized, new_offsets).cast(pa.string())

    def _matches(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the start, end and replacement offset of each match.

        Trie traversal is vectorized over all character positions, advancing one byte at a time.
        """
        is_text_end = np.zeros(len(data) + 1, bool)
        is_text_end[offsets] = True
        lengths, repl_starts = np.zeros((2, len(data)), np.int32)
        starts = np.flatnonzero(data & 0xC0 != 0x80)
        nodes = np.full(len(starts), self._children[0])
        depth = 0
        while len(starts):
            byte = data[starts + depth]
            has_child = self._labels[nodes ^ byte] == byte
            starts = starts[has_child]
            units = (nodes ^ byte)[has_child]
            nodes = self._children[units]
            depth = depth + 1
            is_match = self._ends_rule[units]
            lengths[starts[is_match]] = depth
            repl_starts[starts[is_match]] = self._replacement_starts[nodes[is_match]]
            has_more = ~is_text_end[starts + depth]
            starts, nodes = starts[has_more], nodes[has_more]
        starts = np.flatnonzero(lengths)
        starts = starts[_select_non_overlapping(starts, starts + lengths[starts])]
        return starts, starts + lengths[starts], repl_starts[starts]


def _select_non_overlapping(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask of the sorted matches that do not start inside an earlier selected match."""
    is_selected = np.ones(len(starts), bool)
    covered_until = ends.copy()
    overlapping = np.flatnonzero(starts[1:] < np.maximum.accumulate(ends)[:-1]) + 1
    for i in overlapping.tolist():
        if starts[i] < covered_until[i - 1]:
            is_selected[i], covered_until[i] = False, covered_until[i - 1]
    return is_selected
