"""Tests for encoding and decoding, using the SentencePiece library as the reference."""

import os
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from tastemill.llm.pieces.model import PieceModel
from tastemill.llm.pieces.tokenizer import Decoder, PieceTokenizer
from tastemill.llm.pieces.viterbi import Encoder
from tastemill.llm.queries import TOKENIZER_FILE, load_tokenizer
from tests.llm.corpus import documents, with_conflicting_columns

# Serialized protobuf fields that override the model's settings when appended to the model file.
UNIGRAM = b"\x12\x02\x18\x01"
COLLAPSE_SPACES_NO_PREFIX = b"\x1a\x04\x18\x00\x20\x01"
KEEP_SPACES = b"\x1a\x06\x18\x01\x20\x00\x28\x01"
COLLAPSE_SPACES = b"\x1a\x06\x18\x01\x20\x01\x28\x01"
SPACE_AS_SUFFIX = b"\x12\x03\xc0\x01\x01"
# Synthetic corrupt character map consisting of a single arbitrary byte.
DAMAGED_CHARACTER_MAP = b"\x1a\x03\x12\x01x"


@pytest.fixture
def model_file(tmp_path):
    def write_model(settings: bytes = b"") -> str:
        path = tmp_path / "changed.model"
        path.write_bytes(
            Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE).read_bytes() + settings
        )
        return str(path)

    return write_model


def random_texts(model: PieceModel) -> list[str]:
    rng = random.Random(7)
    alphabets = [model.pieces, model.pieces[259:700], "ab ", " \t\r\n", "=-*. "]
    alphabets += ["é😀\x00梦\U000e0001"]
    return [
        "".join(rng.choices(alphabet, k=rng.randint(0, 40)))
        for alphabet in alphabets
        for _ in range(500)
    ] + [character * n for character in " a=" for n in (*range(40), 1_001)]


def test_bpe_ids_match_sentencepiece_and_round_trip(model_file, medium_tables):
    path = model_file()
    model = PieceModel.read(path)
    texts = (
        pq.read_table(f"{medium_tables}/documents.parquet")["text"]
        .drop_null()
        .to_pylist()
    )
    texts += random_texts(model)
    ids = Encoder(model).encode(pa.array(texts))
    assert ids.to_pylist() == SentencePieceProcessor(model_file=path).encode(texts)
    assert Decoder(model).decode(ids).to_pylist() == texts


@pytest.mark.parametrize("shared_pieces", [8, 1])
def test_words_spanning_multiple_windows_match_sentencepiece(
    model_file, monkeypatch, shared_pieces
):
    """With a one-piece overlap, windows disagree and encoding falls back to a whole-word search."""
    monkeypatch.setattr("tastemill.llm.pieces.viterbi._SHARED_PIECES", shared_pieces)
    path, rng = model_file(), random.Random(3)
    texts = [
        pattern * (3_000 + n)
        for n, pattern in enumerate(["a", " ", "=", "-", "ha", "the"])
    ]
    texts += ["".join(rng.choices("acgt", k=n)) for n in (1_023, 1_024, 4_000)]
    ids = Encoder(PieceModel.read(path)).encode(pa.array(texts)).to_pylist()
    assert ids == SentencePieceProcessor(model_file=path).encode(texts)


def test_respects_whitespace_settings(model_file):
    path = model_file(COLLAPSE_SPACES_NO_PREFIX)
    model = PieceModel.read(path)
    texts = random_texts(model)
    ids = Encoder(model).encode(pa.array(texts)).to_pylist()
    assert ids == SentencePieceProcessor(model_file=path).encode(texts)


def test_unigram_ids_match_sentencepiece(model_file):
    path = model_file(UNIGRAM + COLLAPSE_SPACES_NO_PREFIX)
    model = PieceModel.read(path)
    # A lone space scores so low that SentencePiece's float32 sums would lose all other differences.
    texts = [text.replace(" ", "") for text in random_texts(model)[500:1_500]]
    ids = Encoder(model).encode(pa.array(texts)).to_pylist()
    assert ids == SentencePieceProcessor(model_file=path).encode(texts)


def test_prefers_optimal_path_over_greedy_and_merges_consecutive_unknowns():
    pieces = ("<unk>", "a", "b", "c", "ab", "bc")
    scores = (0, -2, -9, -9, -3, -3)
    model = PieceModel(pieces, scores, (2, 1, 1, 1, 1, 1), False, False, False)
    ids = Encoder(model).encode(pa.array(["abc", "a??é", "?", ""])).to_pylist()
    assert ids == [[1, 5], [1, 0], [0], []]


@pytest.mark.parametrize(
    "rules, spaces", [("nmt_nfkc", KEEP_SPACES), ("nmt_nfkc_cf", COLLAPSE_SPACES)]
)
def test_character_normalization_matches_sentencepiece(model_file, rules, spaces):
    path = model_file(
        SentencePieceNormalizer(rule_name=rules).serialized_model_proto() + spaces
    )
    model = PieceModel.read(path)
    rng = random.Random(5)
    # Combining accents, Hangul jamo, and characters that normalization expands or removes.
    alphabet = "aAeE \t\n\u0301\u0302\u0323\u1100\u1161\u11a8ｶﾞﬁ①™¨\u00a0\u200b\x00\x01"
    texts = ["".join(rng.choices(alphabet, k=n % 30)) for n in range(3_000)]
    texts += ["e", "\u0301", "\x01", *random_texts(model)]
    encoder = Encoder(model)
    expected = SentencePieceProcessor(model_file=path).encode(texts)
    assert (
        model.character_map and encoder.encode(pa.array(texts)).to_pylist() == expected
    )
    assert encoder.encode(pa.array([""])).to_pylist() == [[]]


@pytest.mark.parametrize("change", [DAMAGED_CHARACTER_MAP, SPACE_AS_SUFFIX])
def test_rejects_corrupt_or_unsupported_normalization(model_file, change):
    with pytest.raises(ValueError, match="needs a normalization|rules are damaged"):
        PieceTokenizer.from_file(model_file(change))


def test_edge_case_rows_round_trip(spark):
    texts = [
        None,
        "",
        " ",
        "<s>a</s>",
        "a▁b",
        "same",
        "same",
        "a long text. " * 600_000,
    ]
    docs = with_conflicting_columns(documents(spark, enumerate(texts)))
    result = load_tokenizer().tokenize(docs.selectExpr("*", "'old' AS n_tokens"))
    assert result.columns == [*docs.columns, "n_tokens", "token_ids", "round_trip"]
    rows = result.select("n_tokens", "round_trip").collect()
    assert all(row.round_trip for row in rows)
    assert [row.n_tokens for row in rows[:3]] == [0, 0, 1] and rows[
        -1
    ].n_tokens > 2_000_000


def test_decodes_arbitrary_ids(spark):
    tokenizer = load_tokenizer()
    ids = spark.createDataFrame(
        [(None,), ([1, 2],), ([None, 32_000],), ([258],)], "ids array<int>"
    )
    texts = [row[0] for row in ids.select(tokenizer.decode("ids")).collect()]
    assert texts == ["", "", "⁇  ⁇ ", "�"]
    docs = documents(spark, [(1, " Hello,\n wörld ")])
    assert (
        docs.select(tokenizer.decode(tokenizer.encode("text"))).first()[0]
        == " Hello,\n wörld "
    )
