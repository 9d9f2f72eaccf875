"""Texts as sets of word n-grams, and what a Jaccard threshold implies for the sizes of sets."""

import itertools
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tastemill.llm.arrays import (
    counts_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    is_run_start,
)
from tastemill.llm.words import Words


@dataclass(frozen=True)
class SimilarityConfig:
    """Two texts link if the Jaccard similarity of their sets is at least `threshold`.

    A text's set holds its distinct runs of `n_words` words, with A to Z lower-cased. A shorter text
    has its whole sequence of words as the one element, and a text without words has none. N-grams
    are compared by 64-bit hashes, and the threshold as an exact fraction.
    """

    n_words: int = 5
    threshold: float = 0.8

    def __post_init__(self) -> None:
        if self.n_words < 1 or not 0 < self.fraction <= 1:
            raise ValueError(
                "n_words must be positive and the threshold above 0, up to 1"
            )

    @property
    def fraction(self) -> Fraction:
        """The threshold as the fraction that its decimals mean."""
        return Fraction(self.threshold).limit_denominator(1_000_000)

    def least_overlap(self, sizes: np.ndarray) -> np.ndarray:
        """The fewest n-grams that a set of each size must share with any partner."""
        return -(-sizes * self.fraction.numerator // self.fraction.denominator)

    def reaches(self, overlap, union):
        """Whether an overlap is a large enough share of a union; for arrays or columns."""
        return overlap * self.fraction.denominator >= union * self.fraction.numerator

    def sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Each text's n-gram hashes in ascending order, end to end, and their offsets."""
        words = Words.of(pc.ascii_lower(texts))
        lengths = np.diff(words.first)
        widths = np.minimum(lengths, self.n_words)
        counts = np.where(lengths > 0, lengths - widths + 1, 0)
        begins = concat_ranges(words.first[:-1], counts)
        grams = words.phrase_hashes(begins, begins + np.repeat(widths, counts))
        offsets = counts_to_offsets(counts)
        for start, end in itertools.pairwise(offsets.tolist()):
            grams[start:end].sort()
        distinct = is_run_start(grams, offsets_to_parent_indices(offsets))
        return grams[distinct], counts_to_offsets(distinct)[offsets]
