"""Tokenize text into words on ASCII whitespace, and hash words and phrases."""

import functools
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, regexp_count

from tastemill.llm.arrays import (
    flatten_texts,
    counts_to_offsets,
    concat_ranges,
    scrambled,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Odd multipliers for two independent polynomial hashes of a phrase.
PHRASE_HASH_BASES = (0x9E3779B97F4A7C15, 0xD1342543DE82EF95)

# Bit masks that keep the first 0 to 8 bytes of a little-endian 64-bit integer.
_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def text_or_empty(text: Column | str) -> Column:
    """Return the text as valid UTF-8, replacing null with the empty string."""
    text = col(text) if isinstance(text, str) else text
    return coalesce(make_valid_utf8(text.cast("string")), lit(""))


def word_count(text: Column | str) -> Column:
    """Count the words in a text, returning 0 for null."""
    return regexp_count(text_or_empty(text), lit(WORD_PATTERN)).cast("long")


@dataclass(frozen=True)
class Words:
    """A tokenized batch of texts, with words indexed consecutively across the batch.

    `data` holds the texts' bytes at offsets `text_starts`, each followed by a line feed. Word j is
    `data[starts[j]:ends[j]]`, and text i has the words from `first[i]` up to `first[i + 1]`.
    """

    data: np.ndarray
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Tokenize an array of non-null texts."""
        data, offsets = flatten_texts(
            pc.binary_join_element_wise(texts.cast(pa.string()), "", "\n")
        )
        is_space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
        starts, ends = (
            np.flatnonzero(np.diff(is_space, prepend=True)).reshape(-1, 2).T.copy()
        )
        return cls(data, offsets[:-1], starts, ends, np.searchsorted(starts, offsets))

    @functools.cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, computed over all of its bytes in 8-byte chunks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))

        def read_chunks(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
            return uint64_view[starts] & _BYTE_MASKS[np.minimum(ends - starts, 8)]

        lengths = self.ends - self.starts
        sums = scrambled(read_chunks(self.starts, self.ends)) + lengths.view(np.uint64)
        long_word_idx = np.flatnonzero(lengths > 8)
        n_tail_chunks = (lengths[long_word_idx] - 1) // 8
        word_idx = np.repeat(long_word_idx, n_tail_chunks)
        chunk_idx = concat_ranges(1, n_tail_chunks)
        tail_chunks = read_chunks(
            self.starts[word_idx] + 8 * chunk_idx, self.ends[word_idx]
        ) ^ scrambled(chunk_idx)
        sums[long_word_idx] += np.add.reduceat(
            scrambled(tail_chunks), counts_to_offsets(n_tail_chunks)[:-1]
        )
        return scrambled(sums)

    def phrase_hashes(
        self, starts: np.ndarray, ends: np.ndarray, base: int = PHRASE_HASH_BASES[0]
    ) -> np.ndarray:
        """Return an order-sensitive signed 64-bit hash of each word range `[start, end)`."""
        powers, inverse_powers = (
            np.cumprod(np.full(len(self.starts), factor, np.uint64))
            for factor in (base, pow(base, -1, 1 << 64))
        )
        prefix_sums = np.concatenate(
            [np.zeros(1, np.uint64), np.cumsum(self.hashes * powers)]
        )
        return (
            (prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts]
        ).view(np.int64)
