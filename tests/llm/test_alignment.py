"""Tests for cross-tokenizer alignment against a byte-by-byte reference implementation."""

import hashlib
import os
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from tastemill.llm import queries
from tastemill.llm.alignment.overlaps import BatchAligner
from tastemill.llm.tables import load_corpus_table
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    documents,
    random_text,
    with_conflicting_columns,
)

TEXTS = [
    None,
    "",
    " ",
    "a▁b",
    "<s> <|endoftext|> <0x41>",
    "😀 naïve\r\n\tdon't  12345",
    "\x00",
]
TEXTS += [
    "日本語のテキスト",
    "same text",
    "same text",
    random_text(300, 1),
    "the theory of the thermostat",
]


@pytest.fixture(scope="module")
def aligner():
    return queries.load_aligner()


@pytest.fixture(scope="module")
def models():
    folder = os.environ["TOKENIZER_DIR"]
    tokenizer_a = tokenizers.Tokenizer.from_file(
        os.path.join(folder, queries.BYTE_TOKENIZER_FILE)
    )
    tokenizer_a.encode_special_tokens = True
    return tokenizer_a, sentencepiece.SentencePieceProcessor(
        os.path.join(folder, queries.TOKENIZER_FILE)
    )


@pytest.fixture(scope="module")
def encode(aligner):
    return aligner.a.make_encoder()


def reference_links(models, text: str | None) -> list[tuple]:
    """Link tokens that share bytes, returning (a_index, a_id, b_index, b_id, start, end) tuples."""
    tokenizer_a, tokenizer_b = models
    if not text:
        return []
    encoding_a = tokenizer_a.encode(f" {text}", add_special_tokens=False)
    ids_b = tokenizer_b.encode(text)
    pieces = [
        (
            bytes([int(piece[1:-1], 16)])
            if tokenizer_b.is_byte(b_id)
            else piece.replace("▁", " ").encode()
        )
        for b_id, piece in zip(ids_b, tokenizer_b.id_to_piece(ids_b))
    ]
    if b"".join(pieces) != f" {text}".encode():
        return []
    a_by_byte = [
        (i, a_id)
        for i, (a_id, token) in enumerate(zip(encoding_a.ids, encoding_a.tokens))
        for _ in token
    ]
    b_by_byte = [
        (j, b_id) for j, (b_id, piece) in enumerate(zip(ids_b, pieces)) for _ in piece
    ]
    offsets_by_link = defaultdict(list)
    for offset, (token_a, token_b) in enumerate(zip(a_by_byte, b_by_byte, strict=True)):
        offsets_by_link[*token_a, *token_b].append(offset)
    return [
        (*link, offsets[0], offsets[-1] + 1)
        for link, offsets in offsets_by_link.items()
    ]


def reference_summaries(models, texts: list[str | None]) -> list[tuple]:
    """Return each text's token, group and link counts, agreement metrics and serialized groups."""
    all_links = [reference_links(models, text) for text in texts]
    pair_counts = Counter((link[1], link[3]) for links in all_links for link in links)
    max_counts = {b_id: n for (_, b_id), n in reversed(pair_counts.most_common())}
    summaries = []
    for links in all_links:
        groups = []
        for i, a_id, j, b_id, _, _ in links:
            if not groups or (i not in groups[-1][0] and j not in groups[-1][1]):
                groups.append(({}, {}))
            groups[-1][0][i], groups[-1][1][j] = str(a_id), str(b_id)
        n_a, n_b = (sum(len(group[side]) for group in groups) for side in (0, 1))
        frequencies = [pair_counts[link[1], link[3]] for link in links]
        n_best = sum(n == max_counts[link[3]] for n, link in zip(frequencies, links))
        serialized = ";".join(
            "|".join(",".join(side.values()) for side in group) for group in groups
        )
        summaries.append(
            (n_a, n_b, len(groups), len(links), n_best, sum(frequencies), serialized)
        )
    return summaries


@pytest.mark.parametrize("corpus", ["small_tables", "odd_corpus"])
def test_corpus_alignments_match_brute_force(spark, request, models, corpus):
    folder = request.getfixturevalue(corpus)
    ids, texts = zip(
        *load_corpus_table(spark, folder, "documents")["doc_id", "text"].collect()
    )
    expected = [
        (doc_id, *counts, groups and hashlib.sha256(groups.encode()).hexdigest())
        for doc_id, (*counts, groups) in zip(ids, reference_summaries(models, texts))
    ]
    assert_rows_equal(queries.token_alignments(spark, folder), expected)


def test_links_include_token_positions_and_byte_ranges(spark, aligner, models):
    rows = [*enumerate(TEXTS), (None, "no id")]
    expected = [
        (doc_id, *link)
        for doc_id, text in rows
        for link in reference_links(models, text)
    ]
    assert_rows_equal(
        aligner.links(with_conflicting_columns(documents(spark, rows))), expected
    )


@pytest.mark.parametrize("common_pairs", [0, 7, 1_000_000])
def test_agreement_is_independent_of_common_pairs_limit(
    spark, aligner, models, common_pairs
):
    docs = with_conflicting_columns(documents(spark, [(None, text) for text in TEXTS]))
    statistics = aligner.statistics(
        docs.withColumn("pairs", aligner.alignment("text")["pairs"])
    )
    scored = statistics.with_agreement(common_pairs=common_pairs)
    assert scored.columns == [*docs.columns, "agreement"]
    expected = [
        (t, *s[4:6], *CONFLICTING_COLUMNS)
        for t, s in zip(TEXTS, reference_summaries(models, TEXTS))
    ]
    assert_rows_equal(
        scored.select("text", "agreement.*", *CONFLICTING_COLUMNS), expected
    )


def test_vocabulary_map_selects_most_frequent_aligned_token(spark, aligner, models):
    counts_by_b_id = defaultdict(Counter)
    for _, a_id, _, b_id, _, _ in (
        link for text in TEXTS for link in reference_links(models, text)
    ):
        counts_by_b_id[b_id][a_id] += 1
    expected = [
        (
            b_id,
            max(sorted(counts), key=counts.get),
            max(counts.values()) / counts.total(),
        )
        for b_id, counts in counts_by_b_id.items()
    ]
    pairs = aligner.alignment("text")["pairs"].alias("pairs")
    aligned = documents(spark, enumerate(TEXTS)).select(pairs)
    assert_rows_equal(aligner.statistics(aligned).vocabulary_map(), expected)


@settings(deadline=None, derandomize=True, database=None, max_examples=500)
@given(st.text() | st.text(" \n\t\r\x85\xa0'stlé1٣.-"))
def test_rank_based_encoding_matches_merge_based_encoding(encode, models, text):
    assert (
        encode(text).tolist()
        == models[0].encode(f" {text}", add_special_tokens=False).ids
    )


def test_aligns_long_run_of_repeated_characters(aligner):
    alignment = BatchAligner(aligner.a, aligner.b).align(
        pa.array([" " * 1_100_000 + "x"])
    )
    assert alignment.a.bounds[-1] == alignment.b.bounds[-1] == 1_100_002
