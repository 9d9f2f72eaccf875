"""Deduplicate passages across a corpus by hashing normalized text units.

Each unit is hashed to a 128-bit BLAKE2 digest of its lowercased words. Units are grouped by digest
across the corpus; the first occurrence is kept and the rest are removed from their documents.

Units are lines or paragraphs. Line matching misses passages pasted into the middle of a line, so
word windows are also used as units. Winnowing (Schleimer, Wilkerson and Aiken, 2003) selects
windows by content, so every copy of a passage produces the same windows.
"""

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    row_number,
    sort_array,
    when,
)

from tastemill.llm.arrays import (
    counts_to_offsets,
    offsets_to_parent_indices,
    is_run_start,
    iter_text_slices,
)
from tastemill.llm.frames import deduplicate_by_id, join_as_struct
from tastemill.llm.words import Words, text_or_empty

_UNIT_SCHEMA = (
    "digest_a long, digest_b long, rank double, id long, first_word int, end_word int,"
    " repeats boolean"
)
_CUT_SCHEMA = "text string, removed array<struct<start: int, end: int>>"
_SPANS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))


@dataclass(frozen=True)
class DedupConfig:
    """Unit granularity and minimum match length for passage deduplication.

    A whitespace run with at least `line_feeds` newlines ends a unit: 1 for lines, 2 for paragraphs.

    Windows are `window_words` words long and start at most `window_step` words apart. A duplicate
    passage of `window_words + window_step - 1` words (50 by default) is therefore detected at any
    position, leaving fewer than `window_step` of its words at either end. Set `window_words=None`
    to compare only whole lines or paragraphs.

    By default, duplicate units of any length are removed. If short lines repeat legitimately, as in
    code or verse, raise `min_words`: runs of adjacent duplicates with fewer words are then kept.
    """

    line_feeds: int = 1
    window_words: int | None = 35
    window_step: int = 16
    min_words: int = 1

    def __post_init__(self) -> None:
        if self.line_feeds < 1:
            raise ValueError("a unit must end at one or more line feeds")
        if (
            self.window_words is not None
            and not 1 <= self.window_step <= self.window_words
        ):
            raise ValueError("window_step must lie between 1 and window_words")


def remove_duplicate_passages(
    docs: DataFrame,
    config: DedupConfig = DedupConfig(),
    rank: Column | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    removed_col: str = "removed",
) -> DataFrame:
    """Remove duplicate passages from `docs` and record the removed spans in `removed_col`.

    Occurrences are ordered by numeric `rank` (nulls last), then integer id, then position in the
    text. Duplicates within a document are also removed. Each span has a `start` and an exclusive
    `end` in code points of the original text, and the output text is the original minus exactly
    those spans. An existing `removed_col` is overwritten; other columns pass through.

    Fully duplicated documents are kept with empty text. Null, empty and blank texts, and rows with
    a null id, are unchanged. Rows sharing an id are deduplicated, keeping the greatest text value.
    Texts are never truncated, and empty input produces empty output.
    """
    docs = deduplicate_by_id(docs, id_col, text_col)
    texts = docs.filter(col(id_col).isNotNull()).select(
        coalesce(lit(rank).cast("double"), lit(float("nan"))).alias("rank"),
        col(id_col).cast("long").alias("id"),
        text_or_empty(text_col).alias("text"),
    )
    duplicates_by_doc = (
        _find_duplicate_units(texts, config)
        .groupBy("id")
        .agg(sort_array(collect_list(array("first_word", "end_word"))).alias("units"))
    )

    @arrow_udf(_CUT_SCHEMA)
    def remove_spans(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for originals, duplicates in batches:
            for rows in iter_text_slices(originals):
                yield _remove_duplicate_spans(
                    originals[rows], duplicates[rows], config.min_words
                )

    joined, temp_col = join_as_struct(docs, duplicates_by_doc, id_col, "left")
    temp_struct = col(temp_col)
    # Only send texts that contain duplicates to the Python workers.
    affected_text = when(temp_struct.isNotNull(), text_or_empty(text_col)).otherwise("")
    # Without `explode`, a downstream filter would start a second set of Python workers.
    udf_result = explode(array(remove_spans(affected_text, temp_struct["units"])))
    text = when(F.size(temp_struct["removed"]) > 0, temp_struct["text"]).otherwise(
        col(text_col)
    )
    return (
        joined.withColumn(temp_col, udf_result)
        .withColumns({text_col: text, removed_col: temp_struct["removed"]})
        .drop(temp_col)
    )


def _find_duplicate_units(texts: DataFrame, config: DedupConfig) -> DataFrame:
    """Return all units except the first occurrence of each digest.

    To avoid skew, each task flags the duplicates it can detect locally, and those rows are salted
    by document id. Even a line found in every document then sends only a few rows per task to the
    partition that ranks its digest.
    """

    def hash_units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = (
            batch[rows] for batch in batches for rows in iter_text_slices(batch["text"])
        )
        return mark_duplicates(_hash_units(documents, config) for documents in slices)

    digest_window = Window.partitionBy(
        "digest_a", "digest_b", when(col("repeats"), col("id"))
    )
    is_duplicate = (
        row_number().over(digest_window.orderBy("rank", "id", "first_word")) > 1
    )
    hashed = texts.mapInArrow(hash_units, _UNIT_SCHEMA)
    return hashed.withColumn("later", is_duplicate).filter("repeats OR later")


def mark_duplicates(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add a `repeats` column flagging known duplicates of an earlier unit by rank, id and position.

    The first occurrence of a duplicated digest stays cached as long as each new batch contains that
    digest. This catches frequent digests while limiting the cache to the size of one batch.
    """
    cached: list[pa.RecordBatch] = []
    for batch in batches:
        combined = pa.Table.from_batches([batch, *cached])
        keys = [
            combined[name].to_numpy() for name in ("digest_a", "digest_b", "rank", "id")
        ]
        order = np.lexsort(keys[::-1])
        is_first = is_run_start(keys[0][order], keys[1][order])
        is_duplicate = np.empty(len(order), bool)
        is_duplicate[order] = ~is_first
        cached = combined.take(order[:-1][is_first[:-1] & ~is_first[1:]]).to_batches()
        yield batch.append_column("repeats", pa.array(is_duplicate[: len(batch)]))


def _hash_units(batch: pa.RecordBatch, config: DedupConfig) -> pa.RecordBatch:
    """Split a batch of documents into units and return their digests in position order."""
    words = Words.of(pc.utf8_lower(batch["text"]))
    word_to_doc = offsets_to_parent_indices(words.first)
    spans = [_lines(words, config.line_feeds)]
    if config.window_words is not None:
        spans.append(
            _winnow_windows(words, word_to_doc, config.window_words, config.window_step)
        )
    # Deduplicate ranges so a window that coincides with a line is not flagged as its duplicate.
    starts, ends = np.concatenate(spans, axis=1)
    starts, ends = np.divmod(np.unique((starts << 32) + ends), 1 << 32)

    digest_a, digest_b = _hash_word_ranges(words, starts, ends)
    doc_indices = word_to_doc[starts]
    return pa.record_batch(
        {
            "digest_a": digest_a,
            "digest_b": digest_b,
            "rank": batch["rank"].take(doc_indices),
            "id": batch["id"].take(doc_indices),
            "first_word": (starts - words.first[doc_indices]).astype(np.int32),
            "end_word": (ends - words.first[doc_indices]).astype(np.int32),
        }
    )


def _hash_word_ranges(words: Words, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each word range, with one space after every word, and return both 64-bit halves."""
    offsets = counts_to_offsets(words.ends - words.starts + 1)
    mask_deltas = np.zeros(len(words.data) + 1, np.int8)
    mask_deltas[words.starts] += 1
    mask_deltas[words.ends + 1] -= 1
    normalized = words.data[mask_deltas[:-1].cumsum(dtype=np.int8).view(bool)]
    normalized[offsets[1:] - 1] = ord(" ")
    buffer = normalized.tobytes()
    bounds = zip(offsets[starts].tolist(), offsets[ends].tolist())
    digests = [
        hashlib.blake2b(buffer[start:end], digest_size=16).digest()
        for start, end in bounds
    ]
    return np.frombuffer(b"".join(digests), "<i8").reshape(-1, 2).T


def _lines(words: Words, line_feeds: int) -> np.ndarray:
    """Return the start and exclusive end word indices of each non-blank line or paragraph."""
    next_word_indices = np.searchsorted(
        words.starts, np.flatnonzero(words.data == 0x0A)
    )
    bounds = np.union1d(
        np.flatnonzero(np.bincount(next_word_indices) >= line_feeds), words.first
    )
    return np.stack([bounds[:-1], bounds[1:]])


def _winnow_windows(
    words: Words, word_to_doc: np.ndarray, size: int, step: int
) -> np.ndarray:
    """Select the minimum-hash window from every `step` consecutive windows in a document."""
    starts = np.arange(len(word_to_doc) - size + 1)
    if len(starts) < step:
        return np.empty((2, 0), np.int64)
    hashes = words.phrase_hashes(starts, starts + size)
    # Compute a sliding minimum by doubling the width; overlapping halves allow any final width.
    width = 1
    while width < step:
        shift = min(width, step - width)
        starts = np.where(
            hashes[shift:] < hashes[:-shift], starts[shift:], starts[:-shift]
        )
        hashes = np.minimum(hashes[shift:], hashes[:-shift])
        width += shift
    selected = starts[word_to_doc[: len(starts)] == word_to_doc[-len(starts) :]]
    selected = selected[is_run_start(selected)]
    return np.stack([selected, selected + size])


def _remove_duplicate_spans(
    texts: pa.Array, duplicates: pa.Array, min_words: int
) -> pa.Array:
    """Remove duplicate runs of at least `min_words` words; return the texts and removed spans."""
    words = Words.of(texts)
    cleaned_texts, removed_spans = [], []
    for i, (text, units) in enumerate(
        zip(texts.cast(pa.binary()), duplicates.to_pylist())
    ):
        doc_words = slice(*words.first[i : i + 2])
        starts, ends = (
            pos[doc_words] - words.text_starts[i] for pos in (words.starts, words.ends)
        )
        raw = text.as_py()
        ranges = _merge_word_ranges(units or [], min_words)
        cleaned, spans = _remove_byte_spans(
            raw,
            [_expand_to_whitespace(raw, starts, ends, *bounds) for bounds in ranges],
        )
        cleaned_texts.append(cleaned if spans else None)
        removed_spans.append(spans)
    columns = [pa.array(cleaned_texts, pa.string()), pa.array(removed_spans, _SPANS)]
    return pa.StructArray.from_arrays(columns, ["text", "removed"])


def _merge_word_ranges(ranges: list[list[int]], min_words: int) -> list[list[int]]:
    """Merge sorted word ranges that overlap or are adjacent, and drop those under `min_words`."""
    merged: list[list[int]] = []
    for start, end in ranges:
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return [bounds for bounds in merged if bounds[1] - bounds[0] >= min_words]


def _expand_to_whitespace(
    raw: bytes, starts: np.ndarray, ends: np.ndarray, first_word: int, end_word: int
) -> tuple[int, int]:
    """Return a word range's byte span, including the whitespace on the side with fewer newlines.

    At the start or end of the text, the whitespace on both sides is included.
    """
    prev_end = ends[first_word - 1] if first_word else 0
    next_start = starts[end_word] if end_word < len(starts) else len(raw)
    if first_word == 0 or end_word == len(starts):
        return prev_end, next_start
    if raw.count(b"\n", prev_end, starts[first_word]) >= raw.count(
        b"\n", ends[end_word - 1], next_start
    ):
        return starts[first_word], next_start
    return prev_end, ends[end_word - 1]


def _remove_byte_spans(
    raw: bytes, byte_spans: list[tuple[int, int]]
) -> tuple[str, list[tuple[int, int]]]:
    """Remove sorted byte spans and return the remaining text and the spans in code points."""
    segments, spans, byte_pos, char_pos = [], [], 0, 0
    for start, end in byte_spans:
        segments.append(raw[byte_pos:start].decode())
        char_start = char_pos + len(segments[-1])
        byte_pos = end
        char_pos = char_start + len(raw[start:end].decode())
        spans.append((char_start, char_pos))
    return "".join([*segments, raw[byte_pos:].decode()]), spans
