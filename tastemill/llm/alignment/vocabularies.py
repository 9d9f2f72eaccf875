"""Tokenizer vocabularies for alignment: a mapping from token id to bytes, plus an encoder factory.

A vocabulary is loaded once and serialized with the tasks, so executors do not need the model file.
Every encoder prepends a space to the text and treats special token strings as plain text.
"""

import functools
import json
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
import tokenizers

Encoder = Callable[[str], np.ndarray]

# The pre-tokenization regex that byte-level models apply before BPE merges.
_SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Bytes that byte-level vocabularies map to the same code point. The rest map to U+0100 onward.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


@dataclass(frozen=True, eq=False)
class Vocabulary:
    """The bytes of each token id (`spellings`), and a factory that builds a task's encoder."""

    spellings: pa.Array
    make_encoder: Callable[[], Encoder]

    def __len__(self) -> int:
        return len(self.spellings)

    @classmethod
    def byte_level(cls, path: str) -> "Vocabulary":
        """Load a byte-level BPE model from a `tokenizers` JSON file."""
        source = Path(path).read_text(encoding="utf-8")
        config = json.loads(source)
        if (config["decoder"] or {}).get("type") != "ByteLevel":
            raise ValueError(f"{path} is not a byte-level model")
        unprintable = sorted(set(range(256)).difference(_PRINTABLE))
        byte_decoder = dict(enumerate(unprintable, 0x100))
        vocab = config["model"]["vocab"]
        added_tokens = config["added_tokens"]
        id_to_bytes = {token["id"]: token["content"].encode() for token in added_tokens}
        ranks = {
            token.translate(byte_decoder).encode("latin-1"): token_id
            for token, token_id in vocab.items()
            if token_id not in id_to_bytes
        }
        id_to_bytes.update(zip(ranks.values(), ranks))
        token_bytes = pa.array(
            [id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 1)]
        )
        mergeable_ranks = ranks if _ids_are_ranks(config) else None
        return cls(
            token_bytes,
            functools.partial(_build_byte_level_encoder, source, mergeable_ranks),
        )

    @classmethod
    def sentence_pieces(cls, path: str) -> "Vocabulary":
        """Load a SentencePiece model that prepends a space to every text."""
        proto = Path(path).read_bytes()
        model = sentencepiece.SentencePieceProcessor(model_proto=proto)

        def get_token_bytes(token_id: int) -> bytes:
            piece = model.id_to_piece(token_id)
            if model.is_byte(token_id):
                return bytes.fromhex(piece[3:5])
            return piece.replace("▁", " ").encode()

        token_bytes = pa.array(
            [get_token_bytes(token_id) for token_id in range(len(model))]
        )
        return cls(token_bytes, functools.partial(_build_sentencepiece_encoder, proto))


def _ids_are_ranks(config: dict) -> bool:
    """Return whether the model only pre-tokenizes and merges, with token ids in merge order."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    merged_ids = [
        model["vocab"].get("".join(merge).replace(" ", "")) for merge in model["merges"]
    ]
    expected_settings = {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "use_regex": True,
    }
    return (
        config["normalizer"] is None
        and all(
            pre_tokenizer.get(key) == value for key, value in expected_settings.items()
        )
        and all(token["special"] for token in config["added_tokens"])
        and merged_ids == list(range(256, 256 + len(merged_ids)))
    )


def _build_byte_level_encoder(source: str, ranks: dict[bytes, int] | None) -> Encoder:
    """Build an encoder, using tiktoken if `ranks` is given since it returns the same ids 4x faster.
    tiktoken rejects runs of a million similar characters, so those texts fall back to `tokenizers`.
    """

    @functools.cache
    def load_tokenizer() -> tokenizers.Tokenizer:
        tokenizer = tokenizers.Tokenizer.from_str(source)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode_with_tokenizers(text: str) -> np.ndarray:
        return np.array(
            load_tokenizer().encode(f" {text}", add_special_tokens=False).ids, np.uint32
        )

    if ranks is None:
        return encode_with_tokenizers
    encoding = tiktoken.Encoding(
        "", pat_str=_SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )

    def encode_with_tiktoken(text: str) -> np.ndarray:
        try:
            return encoding.encode_to_numpy(f" {text}")
        except ValueError:
            return encode_with_tokenizers(text)

    return encode_with_tiktoken


def _build_sentencepiece_encoder(proto: bytes) -> Encoder:
    model = sentencepiece.SentencePieceProcessor(model_proto=proto)
    return lambda text: np.array(model.encode(text), np.uint32)
