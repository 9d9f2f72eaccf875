"""A SentencePiece model as column functions."""

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, size

from tastemill.llm.arrays import (
    bounded_slices,
    list_array,
    counts_to_offsets,
    iter_text_slices,
)
from tastemill.llm.frames import unique_column_name
from tastemill.llm.pieces.model import PieceType, PieceModel
from tastemill.llm.pieces.viterbi import Encoder
from tastemill.llm.words import text_or_empty

# A larger slice has relatively fewer distinct words to search, but takes more memory.
_ENCODE_SLICE_BYTES = 3 << 20
_DECODE_SLICE_IDS = 1 << 19

# What the format prints for the unknown piece.
_UNKNOWN_TEXT = " \u2047 "


class Decoder:
    """The bytes that each id of a model stands for."""

    def __init__(self, model: PieceModel) -> None:
        surfaces = [piece.encode() for piece in model.pieces]
        for number in model.ids_of(PieceType.CONTROL):
            surfaces[number] = b""
        for value, number in model.byte_ids().items():
            surfaces[number] = bytes([value])
        self._unknown = model.ids_of(PieceType.UNKNOWN)[0]
        surfaces[self._unknown] = _UNKNOWN_TEXT.encode()
        self._surfaces = pa.array(surfaces, pa.binary())
        self._prefix = b" " if model.dummy_prefix else b""

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """The text of each list of ids."""
        lengths = pc.list_value_length(id_lists).fill_null(0).to_numpy()
        texts = []
        for part in bounded_slices(lengths, _DECODE_SLICE_IDS):
            ids = pc.list_flatten(id_lists[part]).fill_null(-1).to_numpy()
            ids = np.where((ids >= 0) & (ids < len(self._surfaces)), ids, self._unknown)
            surfaces = list_array(
                self._surfaces.take(ids), counts_to_offsets(lengths[part])
            )
            for raw in pc.binary_join(surfaces, b"").to_pylist():
                texts.append(raw.removeprefix(self._prefix).decode(errors="replace"))
        return pa.array(texts, pa.string())


class PieceTokenizer:
    """Encodes and decodes as SentencePiece does, for unigram and byte-pair models.

    One difference keeps the round trip exact: the character U+2581, which model files use for the
    space, is here a character of its own. Rows are independent of each other, so nothing is
    shuffled, repeated rows get equal results, and an empty table gives an empty one.
    """

    def __init__(self, model: PieceModel) -> None:
        self._encoder = Encoder(model)
        self._decoder = Decoder(model)

    @classmethod
    def from_file(cls, path: str | Path) -> "PieceTokenizer":
        """Load a model file. Only the submitting machine needs it."""
        return cls(PieceModel.read(path))

    def encode(self, text: Column | str) -> Column:
        """The ids of a whole text of any length. Null and empty texts have none, and the names of
        control pieces, such as `<s>`, are ordinary text."""
        encoder = self._encoder

        @arrow_udf("array<int>")
        def encode_pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return map(encoder.encode, _slice_batches(batches))

        return encode_pieces(text_or_empty(text))

    def decode(self, ids: Column | str) -> Column:
        """The text of a list of ids. A null list and control pieces give nothing, null and invalid
        ids read as the unknown piece, and bytes that are not UTF-8 as U+FFFD."""
        decoder = self._decoder

        @arrow_udf("string")
        def decode_pieces(id_lists: pa.Array) -> pa.Array:
            return decoder.decode(id_lists)

        return decode_pieces(ids)

    def tokenize(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add `token_ids`, `n_tokens`, and `round_trip`: whether decoding the ids gives the text
        back, with null as the empty text. It is false for a text that the model's normalization
        changes. Columns of those names are replaced."""
        encoder, decoder = self._encoder, self._decoder

        @arrow_udf("token_ids array<int>, round_trip boolean")
        def encode_and_check(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in _slice_batches(batches):
                ids = encoder.encode(texts)
                intact = pc.equal(decoder.decode(ids), texts)
                yield pa.StructArray.from_arrays(
                    [ids, intact], ["token_ids", "round_trip"]
                )

        work = unique_column_name(docs)
        ids = col(work)["token_ids"]
        round_trip = col(work)["round_trip"]
        return (
            docs.withColumn(work, encode_and_check(text_or_empty(text_col)))
            .withColumns(
                {"token_ids": ids, "n_tokens": size(ids), "round_trip": round_trip}
            )
            .drop(work)
        )


def _slice_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for texts in batches:
        for part in iter_text_slices(texts, _ENCODE_SLICE_BYTES):
            yield texts[part]
