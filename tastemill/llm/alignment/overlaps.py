"""Compute token overlaps between two tokenizations of a batch of texts.

Two byte ranges overlap if and only if one starts inside the other. An as-of join by document matches
each token to the last token on the other side that starts at or before it, so running the join in
both directions finds all overlaps. An alignment group ends where two linked tokens share an end offset.
"""

import functools
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from tastemill.llm.alignment.vocabularies import Vocabulary
from tastemill.llm.arrays import (
    list_array,
    counts_to_offsets,
    offsets_to_parent_indices,
)

# The separator before a token id in the group notation: between ids on the same side, between the
# two sides of a group, between groups, and at the start of a text.
_SEPARATORS = (",", "|", ";", "")


@dataclass(frozen=True)
class TokenBatch:
    """One tokenizer's tokens, indexed across the whole batch. Text i has the tokens in
    `[first[i], first[i + 1])`, and token j spans the batch's bytes in `[bounds[j], bounds[j + 1])`.
    """

    ids: np.ndarray
    first: np.ndarray
    bounds: np.ndarray

    def starts(self, index_col: str) -> pd.DataFrame:
        """Return each token's `document` and `start` offset, with its index in `index_col`."""
        columns = {
            "document": offsets_to_parent_indices(self.first),
            "start": self.bounds[:-1],
        }
        return pd.DataFrame(
            {**columns, index_col: np.arange(len(self.ids))}, copy=False
        )


@dataclass(frozen=True)
class Overlaps:
    """Both tokenizations, and the token indices of each overlapping pair (link) in text order."""

    a: TokenBatch
    b: TokenBatch
    linked_a: np.ndarray
    linked_b: np.ndarray

    @classmethod
    def between(cls, a: TokenBatch, b: TokenBatch) -> "Overlaps":
        """Link the overlapping tokens in two tokenizations of the same bytes."""
        start_dfs = a.starts("a"), b.starts("b")
        a_to_b = pd.merge_asof(*start_dfs, on="start", by="document")
        b_to_a = pd.merge_asof(*reversed(start_dfs), on="start", by="document")
        # Deduplicate: tokens with the same start offset match in both joins.
        starts_inside = (
            b_to_a["start"].to_numpy() > a.bounds[b_to_a["a"].to_numpy(np.int64)]
        )
        # Both indices are non-decreasing across links, so each side can be sorted independently.
        link_indices = (
            np.concatenate([a_to_b[side], b_to_a[side].to_numpy()[starts_inside]])
            for side in "ab"
        )
        return cls(a, b, *(np.sort(indices, kind="stable") for indices in link_indices))

    @functools.cached_property
    def first_links(self) -> np.ndarray:
        """The start offset of each text's links, followed by the final end offset."""
        return np.searchsorted(self.linked_a, self.a.first)

    @functools.cached_property
    def group_bounds(self) -> tuple[np.ndarray, np.ndarray]:
        """For each side, the first token index of each group, followed by the final end offset."""
        next_a = self.linked_a + 1
        next_b = self.linked_b + 1
        group_ends = np.flatnonzero(self.a.bounds[next_a] == self.b.bounds[next_b])
        return np.append(0, next_a[group_ends]), np.append(0, next_b[group_ends])

    def counts(self) -> dict[str, np.ndarray]:
        """Return the token, group and link counts for each text."""
        return {
            "n_a": np.diff(self.a.first),
            "n_b": np.diff(self.b.first),
            "n_groups": np.diff(np.searchsorted(self.group_bounds[0], self.a.first)),
            "n_links": np.diff(self.first_links),
        }


class BatchAligner:
    """Aligns a task's batches, reusing both encoders and the preformatted token id strings."""

    def __init__(self, a: Vocabulary, b: Vocabulary) -> None:
        self._sides = [(vocab.make_encoder(), vocab.spellings) for vocab in (a, b)]
        self._n_ids = max(len(a), len(b))
        self._marked_ids = pa.array(
            [f"{sep}{n}" for sep in _SEPARATORS for n in range(self._n_ids)]
        )

    def align(self, texts: pa.Array) -> Overlaps:
        """Tokenize and align non-null texts. A text gets no tokens if it is empty or does not
        round-trip exactly through both tokenizers."""
        prefixed_texts = pc.binary_join_element_wise(b" ", texts.cast(pa.binary()), b"")
        is_valid = pc.binary_length(texts).to_numpy() > 0
        text_list, encodings = texts.to_pylist(), []
        for encode, token_bytes in self._sides:
            ids_per_text = [encode(text) for text in text_list]
            ids, counts = np.concatenate(ids_per_text), np.array(
                [len(text_ids) for text_ids in ids_per_text]
            )
            pieces = token_bytes.take(ids)
            decoded = pc.binary_join(list_array(pieces, counts_to_offsets(counts)), b"")
            is_valid &= pc.equal(decoded, prefixed_texts).to_numpy(zero_copy_only=False)
            encodings.append((ids, counts, pc.binary_length(pieces).to_numpy()))

        def build_token_batch(
            ids: np.ndarray, counts: np.ndarray, lengths: np.ndarray
        ) -> TokenBatch:
            mask = np.repeat(is_valid, counts)
            return TokenBatch(
                ids[mask],
                counts_to_offsets(counts * is_valid),
                counts_to_offsets(lengths[mask]),
            )

        return Overlaps.between(
            *(build_token_batch(*encoding) for encoding in encodings)
        )

    def notation(self, overlaps: Overlaps) -> pa.Array:
        """Format each text's alignment groups as `a1,a2|b1;a3|b2,b3`."""
        a, b, (starts_a, starts_b) = overlaps.a, overlaps.b, overlaps.group_bounds
        positions_a = np.arange(len(a.ids)) + np.repeat(
            starts_b[:-1], np.diff(starts_a)
        )
        positions_b = np.arange(len(b.ids)) + np.repeat(starts_a[1:], np.diff(starts_b))
        ids, separator_indices = np.zeros((2, len(a.ids) + len(b.ids) + 1), np.int32)
        ids[positions_a], ids[positions_b] = a.ids, b.ids
        separator_indices[starts_a[1:] + starts_b[:-1]] = _SEPARATORS.index("|")
        separator_indices[starts_a + starts_b] = _SEPARATORS.index(";")
        separator_indices[a.first + b.first] = _SEPARATORS.index("")
        formatted_ids = self._marked_ids.take(separator_indices * self._n_ids + ids)
        return pc.binary_join(list_array(formatted_ids, a.first + b.first), "")
