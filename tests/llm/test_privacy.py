"""Tests for PII detection. All addresses and numbers are synthetic."""

import hashlib
import itertools
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tastemill.llm import queries
from tastemill.llm.privacy.detection import masked, detect_pii_spans
from tastemill.llm.privacy.network import Network
from tastemill.llm.privacy.patterns import SPANS_SCHEMA, find_pattern_spans
from tastemill.llm.privacy.supervision import (
    generate_synthetic_value,
    build_weakly_labeled_examples,
)
from tastemill.llm.privacy.tagger import Tagger, TrainingConfig
from tastemill.llm.privacy.windows import SpanProposal, reconcile_proposals
from tastemill.llm.tables import load_corpus_table
from tests.compare import assert_rows_equal
from tests.llm.corpus import documents, random_text, with_conflicting_columns

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
LABELED_SCHEMA = f"text string, spans {SPANS_SCHEMA}"


def reference_spans(text: str) -> list[tuple[str, int, int]]:
    def is_valid(kind: str, value: str) -> bool:
        digits = [int(digit) for digit in re.findall("[0-9]", value)]
        luhn = sum(
            sum(divmod(d * (1 + n % 2), 10)) for n, d in enumerate(reversed(digits))
        )
        if kind == "ip":
            return max(map(int, value.split("."))) <= 255
        if kind == "card":
            return 16 <= len(digits) <= 19 and luhn % 10 == 0
        return kind == "email" or 8 <= len(digits) <= 15

    return [
        (kind, *match.span())
        for kind, pattern in PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(kind, match[0])
    ]


def make_tiny_network(seed: int) -> Network:
    rng = np.random.default_rng(seed)
    shapes = [array.shape for array in Network.untrained(5, 2, 2, 3, seed).arrays()]
    return Network(*(rng.normal(size=shape) for shape in shapes))


def path_scores(network: Network, scores: np.ndarray) -> dict[tuple, float]:
    """Return the score of every possible tag sequence for one window."""
    transitions = network.moves()
    return {
        path: scores[range(len(path)), path].sum()
        + transitions[path[:-1], path[1:]].sum()
        for path in itertools.product(range(len(transitions)), repeat=len(scores))
    }


@pytest.fixture(scope="module")
def given_docs(spark, medium_tables):
    return load_corpus_table(spark, medium_tables, "documents")


@pytest.fixture(scope="module")
def tagger(given_docs) -> Tagger:
    return Tagger.train(
        build_weakly_labeled_examples(given_docs.filter(~queries.is_held_out()))
    )


@pytest.fixture(scope="module")
def clean_texts(given_docs) -> list[str]:
    """Return held-out texts that contain no PII."""
    rows = given_docs.filter(queries.is_held_out()).orderBy("doc_id").collect()
    return [row.text for row in rows if not reference_spans(row.text)]


def detect_spans(spark, tagger, texts) -> list[list[tuple]]:
    docs = with_conflicting_columns(documents(spark, enumerate(texts)))
    rows = sorted(docs.select("doc_id", detect_pii_spans("text", tagger)).collect())
    return [[tuple(span[:3]) for span in spans] for _, spans in rows]


@settings(deadline=None, derandomize=True, database=None, max_examples=1_000)
@given(
    st.lists(
        st.sampled_from([*"a_é@.-+ (1", "a@b.c", "1.2.", "0255", "256", "4111", "1111"])
    )
)
def test_pattern_spans_match_reference(pieces):
    texts = ["".join(pieces), "".join(pieces).replace("4111", "4111 1111 1111-1111")]
    assert find_pattern_spans(pa.array(texts)) == [
        reference_spans(text) for text in texts
    ]


@pytest.mark.parametrize("piece", ["a", "1", "1 ", "1.", "+1", "a@"])
def test_patterns_run_in_linear_time_on_repetitive_input(piece):
    text = f"{piece * 300_000}; a@b.c 1.2.3.{'0' * 5_000}4"
    spans = find_pattern_spans(pa.array([text]))[0]
    assert [span.kind for span in spans if span.start > len(piece) * 300_000] == [
        "email",
        "ip",
    ]


def test_loss_matches_brute_force_and_gradient_matches_finite_differences():
    network = make_tiny_network(0)
    symbols, tags = np.array(
        [[[0, 4, 2, 2], [1, 1, 3, 0]], [[0, 1, 2, 3], [4, 4, 0, 0]]]
    ).mT
    loss, gradient = network.gradient(symbols, tags)
    paths = [
        path_scores(network, network.emissions(symbols)[:, :, n]) for n in range(2)
    ]
    losses = [
        np.logaddexp.reduce(list(p.values())) - p[tuple(t)]
        for p, t in zip(paths, tags.T)
    ]
    assert loss == pytest.approx(sum(losses))
    for param, analytic_grad in zip(network.arrays(), gradient.arrays()):
        for index in np.ndindex(param.shape):
            param[index] += 1e-6
            numeric_grad = (network.gradient(symbols, tags)[0] - loss) / 1e-6
            param[index] -= 1e-6
            assert analytic_grad[index] == pytest.approx(numeric_grad, abs=1e-4)


def test_decoding_finds_highest_scoring_path():
    network = make_tiny_network(1)
    scores = np.random.default_rng(1).normal(size=(4, 5, 60))
    scores[:, 0] += np.linspace(0, 14, 60)
    for window, tags in enumerate(network.best_tags(scores).T):
        paths = path_scores(network, scores[:, :, window])
        assert tuple(tags) == max(paths, key=paths.get)


def test_proposals_are_reconciled_across_windows():
    fragments = [
        SpanProposal(0, 0, 10, 30, 2.0),
        SpanProposal(0, 0, 20, 50, 2.0),
        SpanProposal(0, 1, 25, 40, 3.0),
    ]
    conflicting = [
        SpanProposal(1, 0, 0, 9, 2.0),
        SpanProposal(1, 1, 5, 15, 3.0),
        SpanProposal(1, 0, 9, 20, 2.0),
    ]
    assert list(reconcile_proposals(conflicting + fragments)) == [
        SpanProposal(0, 0, 10, 50, 4.0),
        conflicting[0],
        conflicting[2],
    ]


def test_standalone_tagger_held_out_accuracy(tagger, clean_texts):
    rng, texts, expected = random.Random(7), [], set()
    for index, text in enumerate(clean_texts * 2):
        words = text[:2_000].split(" ")
        kind = list(PATTERNS)[index % 4]
        words.insert(rng.randrange(len(words)), generate_synthetic_value(None, [], rng))
        insert_at = rng.randint(0, len(words))
        value = generate_synthetic_value(kind, [], rng)
        start = len(" ".join([*words[:insert_at], ""]))
        texts.append(" ".join([*words[:insert_at], value, *words[insert_at:]]))
        expected.add((index, kind, start, start + len(value)))
    predicted = {
        (n, *span)
        for n, spans in enumerate(tagger.tag(pa.array(texts)))
        for span in spans
    }
    pattern_spans = {
        (n, *span) for n, text in enumerate(texts) for span in reference_spans(text)
    }
    assert len(predicted & expected) >= 0.9 * max(len(predicted), len(expected))
    assert len(pattern_spans & expected) < 0.5 * len(expected)


def test_clean_texts_and_invalid_numbers_are_not_flagged(spark, tagger, clean_texts):
    hard_negatives = [
        "Pay 4111 1111 1111 1112 now",
        "See 999.300.100.200, 2024-05-17, v1.2.3, $1,299.00",
    ]
    assert not any(detect_spans(spark, tagger, clean_texts + hard_negatives))


def test_detects_spans_across_window_boundaries(spark, tagger, clean_texts):
    value = "jane.roe [at] example [dot] org"
    filler = max(clean_texts, key=len)
    texts = [f"{filler[:n]} {value} {filler[n : n + 300]}" for n in range(140, 260)]
    expected = [[("email", n + 1, n + 1 + len(value))] for n in range(140, 260)]
    assert detect_spans(spark, tagger, texts) == expected


def test_handles_edge_case_and_very_long_texts(spark, tagger):
    pii_text = "😀é call (212) 555-0147 or a@b.example"
    long_text = random_text(40_000, "long")
    spans = [("email", 26, 37), ("phone", 8, 22)]
    shifted_spans = [
        (kind, start + len(long_text) + 1, end + len(long_text) + 1)
        for kind, start, end in spans
    ]
    texts = [None, "", " \n", pii_text, pii_text, f"{long_text} {pii_text}"]
    assert detect_spans(spark, tagger, texts) == [
        [],
        [],
        [],
        spans,
        spans,
        shifted_spans,
    ]


def test_masking_replaces_spans_with_placeholders(spark, tagger):
    texts = [None, "Plain.", "é 10.0.0.1@b.example, or call 212-555-0147."]
    spans = detect_pii_spans("text", tagger)
    result = documents(spark, enumerate(texts)).select(masked("text", spans))
    assert_rows_equal(result, [("",), ("Plain.",), ("é <email>, or call <phone>.",)])


def test_personal_data_query_keeps_all_pattern_spans(spark, small_tables):
    texts = dict(
        load_corpus_table(spark, small_tables, "documents")["doc_id", "text"].collect()
    )
    rows = queries.personal_data(spark, small_tables).collect()
    n_pattern_spans = sum(len(reference_spans(text)) for text in texts.values())
    assert (
        len(rows) == len(texts)
        and sum(row.n_tagged for row in rows) >= 0.9 * n_pattern_spans > 0
    )
    for doc_id, *counts, digest, spans, _ in rows:
        expected = reference_spans(texts[doc_id])
        serialized = [":".join(map(str, span)) for span in expected]
        assert counts == [
            sum(span[0] == kind for span in expected) for kind in PATTERNS
        ]
        assert digest == hashlib.sha256(",".join(serialized).encode()).hexdigest()
        assert [span for span in spans.split(",") if span in serialized] == serialized


def test_heavily_duplicated_corpus_yields_examples(spark):
    duplicates = spark.range(50_000).selectExpr(
        "concat('text number ', id % 3) AS text"
    )
    assert (
        build_weakly_labeled_examples(
            duplicates, max_documents=2, n_examples=10
        ).count()
        == 10
    )


def test_custom_entity_tagger_ignores_invalid_labels_and_round_trips(spark, tmp_path):
    def make_example(n: int) -> tuple[str, list]:
        start = len(random_text(2, n)) + 1
        return f"{random_text(2, n)} ID-{1_000 + 7 * n} {random_text(2, -n)}", [
            ("badge", start, start + 7)
        ]

    def train_tagger(rows) -> Tagger:
        labeled = with_conflicting_columns(spark.createDataFrame(rows, LABELED_SCHEMA))
        return Tagger.train(labeled, ["badge"], TrainingConfig(steps=80, batch=16))

    rows = [make_example(n) for n in range(100)]
    invalid_spans = [None, ("other", 0, 3), ("badge", None, 3), ("badge", 500, 600)]
    edge_case_rows = [
        (None, []),
        ("unlabeled ID-1", None),
        (rows[0][0], [*rows[0][1], *invalid_spans]),
    ]
    train_tagger(rows[::-1] * 2 + edge_case_rows).save(spark, str(tmp_path / "tagger"))
    loaded = Tagger.load(spark, str(tmp_path / "tagger"))
    assert all(
        map(
            np.array_equal, loaded.network.arrays(), train_tagger(rows).network.arrays()
        )
    )
    assert detect_spans(spark, loaded, [make_example(500)[0]]) == [make_example(500)[1]]
    assert train_tagger([]).tag(pa.array([make_example(500)[0]])) == [[]]
