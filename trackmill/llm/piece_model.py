"""Parser for SentencePiece protobuf model files."""

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from enum import IntEnum
from typing import Self

# Field numbers from the public protobuf schema, one line each for the model, piece, trainer spec and normalizer spec.
PIECES, TRAINER, NORMALISER = 1, 2, 3
SPELLING, SCORE, KIND = 1, 2, 3
ALGORITHM, SPACE_AS_SUFFIX, UNKNOWN_SURFACE = 3, 24, 44
CHARACTER_MAP, ADDS_PREFIX, COLLAPSES_SPACES, ESCAPES_SPACES = 2, 3, 4, 5
UNIGRAM, BPE = 1, 2

SPACE_MARK = "▁"


class PieceType(IntEnum):
    """Piece types in a SentencePiece vocabulary."""

    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6

    @property
    def is_spelled(self) -> bool:
        """Whether pieces of this type represent literal text."""
        return self in (PieceType.NORMAL, PieceType.USER_DEFINED)


@dataclass(frozen=True)
class PieceModel:
    """A vocabulary indexed by piece ID, with normalization settings. `merges` is true for BPE and false for unigram."""

    spellings: list[str]
    scores: list[float]
    kinds: list[PieceType]
    merges: bool
    character_map: bytes
    adds_prefix: bool
    collapses_spaces: bool
    space: str
    unknown_surface: str

    @property
    def user_defined(self) -> list[str]:
        """The user-defined symbols in the vocabulary, such as chat turn markers."""
        return [
            piece
            for piece, piece_type in zip(self.spellings, self.kinds)
            if piece_type == PieceType.USER_DEFINED
        ]

    @classmethod
    def parse(cls, model_bytes: bytes) -> Self:
        """Parse a serialized model. Raises `ValueError` if it uses unsupported features."""
        fields = list(_fields(model_bytes))
        pieces = [dict(_fields(value)) for number, value in fields if number == PIECES]
        trainer_spec = _merge_nested_fields(fields, TRAINER)
        normalizer_spec = _merge_nested_fields(fields, NORMALISER)
        piece_types = [PieceType(piece.get(KIND, PieceType.NORMAL)) for piece in pieces]
        feature_checks = {
            "spaces as suffixes": trainer_spec.get(SPACE_AS_SUFFIX),
            "an algorithm other than unigram or BPE": trainer_spec.get(
                ALGORITHM, UNIGRAM
            )
            not in (UNIGRAM, BPE),
            "unused pieces": PieceType.UNUSED in piece_types,
        }
        if unsupported := [
            feature for feature, is_used in feature_checks.items() if is_used
        ]:
            raise ValueError(
                f"models with {' or '.join(unsupported)} are not supported"
            )
        return cls(
            spellings=[piece[SPELLING].decode() for piece in pieces],
            scores=[
                struct.unpack("<f", piece.get(SCORE, bytes(4)))[0] for piece in pieces
            ],
            kinds=piece_types,
            merges=trainer_spec.get(ALGORITHM) == BPE,
            character_map=normalizer_spec.get(CHARACTER_MAP, b""),
            adds_prefix=bool(normalizer_spec.get(ADDS_PREFIX, True)),
            collapses_spaces=bool(normalizer_spec.get(COLLAPSES_SPACES, True)),
            space=SPACE_MARK if normalizer_spec.get(ESCAPES_SPACES, True) else " ",
            unknown_surface=trainer_spec.get(UNKNOWN_SURFACE, " ⁇ ".encode()).decode(),
        )


def _merge_nested_fields(
    fields: list[tuple[int, int | bytes]], field_number: int
) -> dict[int, int | bytes]:
    """Merge all occurrences of a nested message into one dict of fields. Later values override earlier ones."""
    return dict(
        _fields(b"".join(value for number, value in fields if number == field_number))
    )


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield `(field_number, value)` for each field in a protobuf message.

    Supported wire types are 0 (varint), 1 (64-bit), 2 (length-delimited) and 5 (32-bit).
    """
    position = 0

    def read_varint() -> int:
        nonlocal position
        value = shift = 0
        while True:
            byte, position = message[position], position + 1
            value, shift = value | (byte & 0x7F) << shift, shift + 7
            if byte < 0x80:
                return value

    while position < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            position += size
            yield field_number, message[position - size : position]
