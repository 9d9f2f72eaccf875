"""Split texts into overlapping character windows and reconcile the spans predicted in them."""

import bisect
import itertools
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tastemill.llm.arrays import flatten_texts, concat_ranges
from tastemill.llm.privacy.network import OUTSIDE_TAG

N_SYMBOLS = 128


def _build_symbol_table() -> np.ndarray:
    """Build the byte-to-symbol table. ASCII maps to itself, except that whitespace and control
    characters map to a space and digits 2-9 share a symbol. All others share the last symbol.
    """
    symbols = np.arange(256).clip(ord(" "), N_SYMBOLS - 1).astype(np.uint8)
    symbols[ord("2") : ord("9") + 1] = ord("2")
    return symbols


_SYMBOL_TABLE = _build_symbol_table()


class SpanProposal(NamedTuple):
    """A candidate span. `text` and `kind` are indices, and `evidence` is its confidence score."""

    text: int
    kind: int
    start: int
    end: int
    evidence: float


@dataclass(frozen=True)
class Windows:
    """A batch of windows, one per column of `symbols`, with their `text` index, `start` offset
    and text `length`.

    Adjacent windows overlap by two margins, so every character has one window in which it is at
    least `margin` from both edges. Texts are padded with spaces and never share a window.
    """

    symbols: np.ndarray
    text: np.ndarray
    start: np.ndarray
    length: np.ndarray
    margin: int

    @classmethod
    def of(
        cls, texts: pa.Array, width: int, margin: int, batch_size: int
    ) -> Iterator["Windows"]:
        """Yield batches of about `batch_size` windows that fully cover the non-nullable `texts`."""
        data, offsets = flatten_texts(texts)
        is_continuation = (data & 0xC0) == 0x80
        symbols = _SYMBOL_TABLE[data[~is_continuation]]
        offsets = offsets - np.searchsorted(np.flatnonzero(is_continuation), offsets)
        lengths = np.diff(offsets)
        stride = width - 2 * margin
        counts = -(-lengths // stride)
        if not counts.any():
            return
        sliding_view = np.lib.stride_tricks.sliding_window_view(
            np.pad(symbols, width), width
        )
        locations = np.stack(
            [
                np.repeat(np.arange(len(texts)), counts),
                concat_ranges(0, counts) * stride,
            ]
        )
        for text_idx, core_start in np.array_split(
            locations, -(-counts.sum() // batch_size), axis=1
        ):
            start = core_start - margin
            positions = np.arange(width)[:, None]
            batch = sliding_view[offsets[text_idx] + start + width].T.copy()
            batch[(positions < -start) | (positions >= lengths[text_idx] - start)] = (
                ord(" ")
            )
            yield cls(batch, text_idx, start, lengths[text_idx], margin)

    def proposals(self, tags: np.ndarray, scores: np.ndarray) -> Iterator[SpanProposal]:
        """Yield tagged spans that overlap a window's core (the part between its margins). Evidence
        measures their lead over the outside tag in the core only, so no character counts twice.
        """
        for window in np.flatnonzero(tags.any(axis=0)):
            tag_seq = tags[:, window]
            offset = int(self.start[window])
            boundaries = np.append(
                np.flatnonzero((tag_seq == OUTSIDE_TAG) | (tag_seq % 2 == 1)),
                len(tag_seq),
            )
            starts = np.flatnonzero(
                np.append(tag_seq[0] != OUTSIDE_TAG, tag_seq[1:] % 2 == 1)
            )
            ends = boundaries[np.searchsorted(boundaries, starts, "right")]
            ends = ends.clip(max=self.length[window] - offset)
            for start, end in zip(starts.tolist(), ends.tolist()):
                core = np.arange(
                    max(start, self.margin), min(end, len(tag_seq) - self.margin)
                )
                if len(core):
                    score_diff = (
                        scores[core, tag_seq[core], window]
                        - scores[core, OUTSIDE_TAG, window]
                    )
                    text_idx = int(self.text[window])
                    kind = (int(tag_seq[start]) - 1) // 2
                    evidence = float(np.logaddexp(0, score_diff).sum())
                    yield SpanProposal(
                        text_idx, kind, max(offset + start, 0), offset + end, evidence
                    )


def reconcile_proposals(proposals: Iterable[SpanProposal]) -> Iterator[SpanProposal]:
    """Resolve proposals, given in window order, into non-overlapping spans for each text.

    Overlapping proposals of the same kind are merged into one span, which takes its start from the
    first window and its end from the last. Of the merged spans, the non-overlapping subset with the
    highest total evidence is kept.
    """
    sorted_proposals = sorted(
        proposals, key=lambda proposal: (proposal.text, proposal.kind)
    )
    for _, group in itertools.groupby(sorted_proposals, lambda proposal: proposal.text):
        spans = [next(group)]
        for current in group:
            last = spans[-1]
            if current.kind == last.kind and current.start < last.end:
                spans[-1] = last._replace(
                    end=current.end, evidence=last.evidence + current.evidence
                )
            else:
                spans.append(current)
        yield from _select_non_overlapping(spans)


def _select_non_overlapping(spans: list[SpanProposal]) -> list[SpanProposal]:
    """Select spans by weighted interval scheduling. Ties go to the spans that end first."""
    spans = sorted(spans, key=lambda span: span.end)
    ends = [span.end for span in spans]
    n_before = [bisect.bisect_right(ends, span.start) for span in spans]
    best_totals = [0.0]
    for span, n in zip(spans, n_before):
        best_totals.append(max(best_totals[-1], best_totals[n] + span.evidence))
    selected, n = [], len(spans)
    while n:
        if best_totals[n] > best_totals[n - 1]:
            selected.append(spans[n - 1])
            n = n_before[n - 1]
        else:
            n -= 1
    return selected[::-1]
