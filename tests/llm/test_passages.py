"""Tests for line, paragraph and passage deduplication."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from tastemill.llm import queries
from tastemill.llm.passages import (
    DedupConfig,
    mark_duplicates,
    remove_duplicate_passages,
)
from tastemill.llm.tables import load_corpus_table
from tastemill.llm.words import Words
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    documents,
    random_text,
    with_conflicting_columns,
    random_words,
)

LINE_UNITS = DedupConfig(window_words=None, min_words=1)


def clean_and_verify(spark, texts, *args, **kwargs) -> list[str]:
    """Return the deduplicated texts, asserting that the removed spans account for every change."""
    result = remove_duplicate_passages(
        documents(spark, enumerate(texts)), *args, **kwargs
    )
    rows = sorted(result.collect())
    for original, row in zip(texts, rows, strict=True):
        for start, end in reversed(row.removed):
            original = original[:start] + original[end:]
        assert original == row.text
    return [row.text for row in rows]


def test_line_dedup_matches_brute_force(spark):
    rng = random.Random(1)
    lines = [random_text(rng.randint(1, 5), n) for n in range(150)]
    texts = ["\n".join(rng.choices(lines, k=rng.randint(1, 9))) for _ in range(60)]
    seen, expected = set(), []
    for text in texts:
        new_lines = [
            line for line in dict.fromkeys(text.split("\n")) if line not in seen
        ]
        seen.update(new_lines)
        expected.append("\n".join(new_lines))
    assert clean_and_verify(spark, texts, LINE_UNITS) == expected


def test_case_and_whitespace_are_ignored_and_offsets_count_code_points(spark):
    docs = documents(spark, [(1, "Été là"), (2, "😀 first\n ÉTÉ\t LÀ\r\nlast")])
    expected = [(1, "Été là", []), (2, "😀 first\n last", [(9, 18)])]
    assert (
        sorted(map(tuple, remove_duplicate_passages(docs, LINE_UNITS).collect()))
        == expected
    )


def test_paragraph_dedup_matches_only_whole_paragraphs(spark):
    texts = ["a b\nc d\n\ne f", "a b\n\nc d", "g h\n\na b c\nd\n \ni j"]
    config = DedupConfig(line_feeds=2, window_words=None, min_words=1)
    assert clean_and_verify(spark, texts, config) == [*texts[:2], "g h\n\ni j"]


def test_detects_fifty_word_passage_at_any_offset_in_line(spark):
    passages = [random_words(50, f"passage {n}") for n in range(20)]
    base_docs = [random_words(60, f"host {n}") for n in range(60)]
    texts = [
        " ".join(base[:n] + passages[n % 20] + base[n:])
        for n, base in enumerate(base_docs)
    ]
    result = clean_and_verify(spark, texts)
    assert result[:20] == texts[:20]
    for base, text in zip(base_docs[20:], result[20:]):
        assert [word for word in text.split() if word in base] == base
        assert len(text.split()) <= 60 + 15


def test_corpus_dedup_matches_brute_force(spark, small_tables):
    seen, expected = set(), []
    for doc_id, text, *_ in sorted(
        load_corpus_table(spark, small_tables, "documents").collect()
    ):
        lower_words = text.lower().split()
        bounds = np.cumsum(
            [0, *(len(line.split()) for line in text.split("\n"))]
        ).tolist()
        line_spans = {
            (begin, end) for begin, end in zip(bounds, bounds[1:]) if begin < end
        }
        starts = np.arange(len(lower_words) - 34)
        hashes = Words.of(pa.array([text.lower()])).phrase_hashes(starts, starts + 35)
        minimizer_starts = {
            n + int(hashes[n : n + 16].argmin()) for n in range(len(hashes) - 15)
        }
        removed = set()
        for begin, end in sorted(line_spans | {(n, n + 35) for n in minimizer_starts}):
            if (unit := tuple(lower_words[begin:end])) in seen:
                removed.update(range(begin, end))
            seen.add(unit)
        expected.append(
            (doc_id, [word for n, word in enumerate(text.split()) if n not in removed])
        )
    rows = queries.deduplicated_texts(spark, small_tables).collect()
    assert_rows_equal([(row.doc_id, row.text.split()) for row in rows], expected)


def test_keeps_distinct_lines_with_colliding_polynomial_hashes(spark):
    texts = [
        " ".join("ab"[(n.bit_count() + flip) % 2] for n in range(2_048))
        for flip in (0, 1)
    ]
    assert clean_and_verify(spark, texts, LINE_UNITS) == texts


def test_removes_short_duplicates_unless_min_words_is_set(spark):
    notice = random_text(12, "notice")
    body = random_text(80, "body")
    texts = [
        f"{notice}\n{body}",
        f"{notice}\n{random_text(80, 1)}",
        f"own words\n{notice}\n{body}",
    ]
    assert clean_and_verify(spark, [*texts, texts[0]]) == [
        texts[0],
        random_text(80, 1),
        "own words",
        "",
    ]
    assert clean_and_verify(spark, [*texts, texts[0]], DedupConfig(min_words=35)) == [
        *texts[:2],
        "own words",
        "",
    ]


def test_rank_takes_precedence_over_id(spark):
    rank = when(col("doc_id") > 0, col("doc_id") % 2)
    assert clean_and_verify(spark, ["same"] * 5, LINE_UNITS, rank) == [
        "",
        "",
        "same",
        "",
        "",
    ]


def test_handles_hot_key_line_and_very_long_text(spark):
    hot_line = random_text(40, "hot")
    long_text = random_text(100_000, "long")
    result = clean_and_verify(
        spark,
        [f"{hot_line}\n{n}" for n in range(2_000)] + [f"{long_text}\n{long_text}"],
    )
    assert result == [f"{hot_line}\n0", *map(str, range(1, 2_000)), long_text]


def test_marks_unit_as_duplicate_unless_earliest_so_far_in_task():
    def make_batch(ids: list[int], rank: float = float("nan")) -> pa.RecordBatch:
        rows = [{"digest_a": 1, "digest_b": 1, "rank": rank, "id": n} for n in ids]
        return pa.RecordBatch.from_pylist(rows)

    batches = [
        make_batch([6, 5]),
        make_batch([7]),
        make_batch([8, 3]),
        make_batch([4]),
        make_batch([9], 0.5),
        make_batch([1]),
    ]
    marked = pa.Table.from_batches(mark_duplicates(batches)).to_pylist()
    assert [unit["id"] for unit in marked if not unit["repeats"]] == [5, 3, 9]
    assert len(marked) == 8


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "a"),
        (4, "a"),
        (None, "a"),
        (5, "a"),
        (6, " \n"),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    result = remove_duplicate_passages(docs, LINE_UNITS, removed_col="spans")
    expected = [*rows[:4], (None, "a"), (5, ""), (6, " \n")]
    assert_rows_equal(
        result.drop("spans"), [(*row, *CONFLICTING_COLUMNS) for row in expected]
    )


def test_rejects_step_larger_than_window():
    with pytest.raises(ValueError):
        DedupConfig(window_words=10, window_step=11)
