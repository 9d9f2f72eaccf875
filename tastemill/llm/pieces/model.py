"""Parse a SentencePiece model file, which contains a single protobuf message."""

import enum
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path


class PieceType(enum.IntEnum):
    """Piece types, numbered as in the model file."""

    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


# Protobuf field numbers for the model, piece, trainer spec and normalizer spec, respectively.
_PIECE, _TRAINER, _NORMALIZER, _DENORMALIZER = 1, 2, 3, 5
_TEXT, _SCORE, _KIND = 1, 2, 3
_ALGORITHM, _SPACE_AS_SUFFIX = 3, 24
_CHARACTER_MAP, _DUMMY_PREFIX, _SQUEEZE_SPACES = 2, 3, 4

# Enum values of the trainer spec's algorithm field.
_UNIGRAM, _BPE = 1, 2

# Represents a space within a piece in the model file.
_SPACE_MARKER = "\u2581"


@dataclass(frozen=True)
class PieceModel:
    """A vocabulary ordered by id, with space markers in `pieces` replaced by plain spaces.

    `by_merging` is True for BPE models and False for unigram models. `dummy_prefix` prepends a
    space to each text, and `squeeze_spaces` collapses repeated spaces and trims both ends.
    Any normalization rules in `character_map` are applied first.
    """

    pieces: tuple[str, ...]
    scores: tuple[float, ...]
    kinds: tuple[int, ...]
    by_merging: bool
    dummy_prefix: bool
    squeeze_spaces: bool
    character_map: bytes = b""

    @classmethod
    def read(cls, path: str | Path) -> "PieceModel":
        """Read a model from a local file on the machine that submits the job.

        Raises ValueError for models this package cannot reproduce exactly: those that treat
        whitespace as a suffix, use denormalization rules, or have user-defined or unused pieces.
        """
        fields = list(_fields(Path(path).read_bytes()))
        entries = [dict(_fields(value)) for number, value in fields if number == _PIECE]
        trainer, normalizer, denormalizer = (
            dict(
                _fields(
                    b"".join(value for number, value in fields if number == spec_field)
                )
            )
            for spec_field in (_TRAINER, _NORMALIZER, _DENORMALIZER)
        )
        kinds = tuple(entry.get(_KIND, PieceType.NORMAL.value) for entry in entries)
        algorithm = trainer.get(_ALGORITHM, _UNIGRAM)
        if algorithm not in (_UNIGRAM, _BPE) or PieceType.UNKNOWN not in kinds:
            raise ValueError(f"{path} is not a unigram or byte-pair model")
        if denormalizer.get(_CHARACTER_MAP) or trainer.get(_SPACE_AS_SUFFIX):
            raise ValueError(f"{path} needs a normalization that is not supported")
        if PieceType.USER_DEFINED in kinds or PieceType.UNUSED in kinds:
            raise ValueError(f"{path} has user-defined or unused pieces")
        return cls(
            pieces=tuple(
                entry[_TEXT].decode().replace(_SPACE_MARKER, " ") for entry in entries
            ),
            scores=tuple(
                struct.unpack("<f", entry.get(_SCORE, bytes(4)))[0] for entry in entries
            ),
            kinds=kinds,
            by_merging=algorithm == _BPE,
            dummy_prefix=bool(normalizer.get(_DUMMY_PREFIX, 1)),
            squeeze_spaces=bool(normalizer.get(_SQUEEZE_SPACES, 1)),
            character_map=normalizer.get(_CHARACTER_MAP, b""),
        )

    def ids_of(self, kind: PieceType) -> list[int]:
        """Return the ids of all pieces of the given type."""
        return [
            piece_id
            for piece_id, piece_kind in enumerate(self.kinds)
            if piece_kind == kind
        ]

    def byte_ids(self) -> dict[int, int]:
        """Map each byte value to its piece id, for models with byte fallback."""
        return {
            int(self.pieces[piece_id][1:-1], 16): piece_id
            for piece_id in self.ids_of(PieceType.BYTE)
        }


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield (field number, value) pairs. Varints are decoded to int; other values stay as bytes."""
    pos = 0

    def read_varint() -> int:
        nonlocal pos
        start = pos
        while message[pos] >= 0x80:
            pos += 1
        pos += 1
        return sum((byte & 0x7F) << 7 * i for i, byte in enumerate(message[start:pos]))

    while pos < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
            continue
        size = {1: 8, 5: 4}.get(wire_type) or read_varint()
        pos += size
        yield field_number, message[pos - size : pos]
