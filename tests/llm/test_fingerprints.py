"""Tests for fingerprints based on homomorphic paragraph hashing."""

import hashlib
import struct

import pytest
from pyspark.sql.functions import lit

from tastemill.llm.fingerprints import (
    collection_fingerprints,
    fingerprint,
    estimate_jaccard,
    update_fingerprint,
)
from tests.compare import assert_rows_equal
from tests.llm.corpus import documents, random_text, with_conflicting_columns


def reference_fingerprint(text: str | None) -> bytes:
    lanes = [0] * 448
    for paragraph in (text or "").encode().split(b"\n"):
        if paragraph.strip():
            digest = hashlib.shake_128(paragraph.strip()).digest(129)
            vector = [*struct.unpack("<63H", digest[:126]), 1]
            for hash_byte in digest[126:]:
                vector += [
                    (hash_byte == bucket) - (hash_byte == bucket + 128)
                    for bucket in range(128)
                ]
            lanes = [(total + value) % 65_536 for total, value in zip(lanes, vector)]
    return struct.pack("<448H", *lanes)


def test_matches_reference_on_edge_case_and_long_texts(spark):
    many_lines = "\n".join(map(str, range(9_000)))
    texts = [
        None,
        "",
        " \n\t",
        "a",
        "a",
        "a\na",
        "é😀\r\n\nb",
        many_lines,
        f"{many_lines}.",
        "x" * 2_000_000,
    ]
    docs = with_conflicting_columns(documents(spark, enumerate(texts))).coalesce(1)
    expected = [(n, reference_fingerprint(text)) for n, text in enumerate(texts)]
    assert_rows_equal(docs.select("doc_id", fingerprint("text")), expected)
    assert docs.limit(0).select(fingerprint("text")).isEmpty()


def test_fingerprint_depends_on_paragraph_counts_but_not_order(spark):
    docs = documents(
        spark, enumerate(["a\nb\nc", "c\n\n a\nb", "a\nb\nc\nc", "a b\nc"])
    )
    first, reordered, *others = (
        row[0] for row in docs.select(fingerprint("text")).collect()
    )
    assert first == reordered and len({first, *others}) == 3


def test_incremental_update_needs_only_changed_paragraphs(spark):
    df = spark.range(1).select(lit(reference_fingerprint("a\nb\nc")).alias("old"))
    updated_df = df.select(
        update_fingerprint("old", inserted=lit("d\ne"), deleted=lit("b")),
        update_fingerprint("old", deleted=lit("c\nb\na")),
        update_fingerprint(lit(None).cast("binary"), inserted=lit("a")),
    )
    assert list(updated_df.first()) == [
        reference_fingerprint(text) for text in ("a\nc\nd\ne", "", "a")
    ]


def test_estimate_jaccard_approximates_paragraph_overlap(spark):
    def make_text(seeds) -> str:
        return "\n".join(random_text(5, n) for n in seeds)

    pairs = [
        (make_text(range(40)), make_text(range(n, n + 40))) for n in (0, 4, 20, 40)
    ]
    df = spark.createDataFrame([*pairs, (None, ""), (None, "a")], "a string, b string")
    estimates = [
        row[0]
        for row in df.select(
            estimate_jaccard(fingerprint("a"), fingerprint("b"))
        ).collect()
    ]
    assert estimates[1:4] == pytest.approx([36 / 44, 20 / 60, 0], abs=0.1)
    assert [estimates[0], *estimates[4:]] == [1, 1, 0]


@pytest.mark.parametrize("n", [40, 2_000])
def test_estimate_jaccard_counts_repeated_paragraphs_linearly(spark, n):
    left, right = ("\n".join(f"{prefix} {i}" for i in range(n)) for prefix in "ab")
    dividers = "\n* * *" * (n // 2)
    pairs = [
        (left + dividers, right + dividers),
        (left + dividers, left),
        (left, right),
        (dividers, dividers * 2),
    ]
    df = spark.createDataFrame(pairs, "a string, b string")
    estimates = [
        row[0]
        for row in df.select(
            estimate_jaccard(fingerprint("a"), fingerprint("b"))
        ).collect()
    ]
    assert estimates == pytest.approx([1 / 5, 2 / 3, 0, 1 / 2], abs=0.1)


def test_collection_fingerprint_is_sum_of_text_fingerprints(spark):
    docs = with_conflicting_columns(
        documents(spark, [(1, "a\nb"), (1, "a"), (1, None), (None, "c")])
    )
    expected = [
        (1, reference_fingerprint("a\na\nb")),
        (None, reference_fingerprint("c")),
    ]
    assert_rows_equal(collection_fingerprints(docs, ["doc_id"]), expected)
