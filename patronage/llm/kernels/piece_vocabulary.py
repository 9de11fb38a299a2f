"""Parse the pieces and options from a SentencePiece model file (a single protobuf message)."""

import struct
from collections.abc import Iterator
from typing import NamedTuple, Self

# Protobuf enum values for the piece types and the BPE model type.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
_BPE_MODEL_TYPE = 2
# Protobuf field numbers for ModelProto, SentencePiece, TrainerSpec and NormalizerSpec.
_PIECES = 1
_TRAINER = 2
_NORMALIZER = 3
_DENORMALIZER = 5
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE = 3
_SPACE_AS_SUFFIX = 24
_UNKNOWN_SURFACE = 44
_CHARACTER_MAP = 2
_ADD_PREFIX = 3
_TRIM_SPACES = 4
_ESCAPE_SPACES = 5

# Append to a model file to disable its normalizer's character map, dummy prefix and trimming.
WITHOUT_NORMALIZATION = b"\x1a\x06\x12\x00\x18\x00\x20\x00"
# The symbol SentencePiece uses to escape a space.
SPACE_MARK = "▁"


class Vocabulary(NamedTuple):
    """A model's pieces, indexed by id with spaces unescaped, and its normalization options."""

    pieces: list[str]
    scores: list[float]
    kinds: list[int]
    adds_prefix: bool
    trims_spaces: bool
    maps_characters: bool
    unknown_surface: str

    @classmethod
    def parse(cls, model: bytes) -> Self:
        """Parse a serialized model, which must contain a BPE vocabulary."""
        sections = dict(_fields(model))
        trainer, normalizer, denormalizer = (
            dict(_fields(sections.get(n, b"")))
            for n in (_TRAINER, _NORMALIZER, _DENORMALIZER)
        )
        if trainer.get(_MODEL_TYPE) != _BPE_MODEL_TYPE:
            raise ValueError("only merge-type (BPE) vocabularies are supported")
        is_unsupported = trainer.get(_SPACE_AS_SUFFIX) or not normalizer.get(
            _ESCAPE_SPACES, True
        )
        if is_unsupported or denormalizer.get(_CHARACTER_MAP):
            raise ValueError(
                "trailing or unmarked spaces and denormalization are not supported"
            )
        pieces = [
            dict(_fields(value))
            for number, value in _fields(model)
            if number == _PIECES
        ]
        return cls(
            [piece[_TEXT].decode().replace(SPACE_MARK, " ") for piece in pieces],
            [struct.unpack("<f", piece.get(_SCORE, bytes(4)))[0] for piece in pieces],
            [piece.get(_KIND, NORMAL) for piece in pieces],
            adds_prefix=bool(normalizer.get(_ADD_PREFIX, True)),
            trims_spaces=bool(normalizer.get(_TRIM_SPACES, True)),
            maps_characters=bool(normalizer.get(_CHARACTER_MAP)),
            unknown_surface=trainer.get(_UNKNOWN_SURFACE, " ⁇ ".encode()).decode(),
        )

    def ids_of(self, *kinds: int) -> dict[str, int]:
        """Return a piece-to-id mapping for the given piece types."""
        return {
            piece: i for i, piece in enumerate(self.pieces) if self.kinds[i] in kinds
        }


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    position = 0
    while position < len(message):
        tag, position = _read_varint(message, position)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, position = _read_varint(message, position)
        else:
            fixed_size = {1: 8, 5: 4}.get(wire_type)
            size, start = (
                (fixed_size, position)
                if fixed_size
                else _read_varint(message, position)
            )
            value = message[start : start + size]
            position = start + size
        yield field_number, value


def _read_varint(message: bytes, position: int) -> tuple[int, int]:
    value = 0
    for i, byte in enumerate(message[position : position + 10]):
        value |= (byte & 0x7F) << 7 * i
        if byte < 0x80:
            return value, position + i + 1
    raise ValueError("this is not a SentencePiece model")
