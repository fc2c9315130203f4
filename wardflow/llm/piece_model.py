"""Parser for SentencePiece model files, which are serialised protocol buffers."""

import struct
from collections import defaultdict
from dataclasses import dataclass
from pathlib import Path

# Piece type enum values used in the model file.
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
# The marker that represents a space in a piece.
SPACE_MARK = "▁"

# Protobuf field numbers for ModelProto, SentencePiece, TrainerSpec and NormalizerSpec, in that order.
_PIECES = 1
_TRAINER = 2
_NORMALIZER = 3
_DENORMALIZER = 5
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE = 3
_SPACE_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_END_ID = 42
_UNKNOWN_SURFACE = 44
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_SQUEEZE_SPACES = 4
_ESCAPE_SPACES = 5
_BPE = 2
# Protobuf wire types: varint, length-delimited, and the fixed-width types mapped to their size in bytes.
_VARINT = 0
_SIZED = 2
_FIXED_WIDTHS = {1: 8, 5: 4}


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece vocabulary, with ``texts``, ``scores`` and ``kinds`` indexed by piece id."""

    texts: list[str]
    scores: list[float]
    kinds: list[int]
    end_id: int
    unknown_surface: str


def read_piece_model(path: str | Path) -> PieceModel:
    """Read a lossless BPE model, as used by most language models. Raise ``ValueError`` for any other model."""
    model = _parse_protobuf_fields(Path(path).read_bytes())
    pieces = [_parse_settings(piece) for piece in model[_PIECES]]
    trainer, normalizer, denormalizer = (
        _parse_settings(b"".join(model[n]))
        for n in (_TRAINER, _NORMALIZER, _DENORMALIZER)
    )
    texts = [piece[_TEXT].decode() for piece in pieces]
    kinds = [piece.get(_KIND, NORMAL) for piece in pieces]
    normal_pieces = {text for text, kind in zip(texts, kinds) if kind == NORMAL}
    requirements = {
        "the type BPE": trainer.get(_MODEL_TYPE) == _BPE,
        "byte fallback": trainer.get(_BYTE_FALLBACK),
        "no character normalisation": not (
            normalizer.get(_CHARACTER_MAP) or denormalizer.get(_CHARACTER_MAP)
        ),
        "every space kept and marked": not normalizer.get(_SQUEEZE_SPACES, 1)
        and normalizer.get(_ESCAPE_SPACES, 1),
        "a space put before the text": normalizer.get(_DUMMY_PREFIX, 1)
        and not trainer.get(_SPACE_AS_SUFFIX),
        "no user-defined or unused pieces": set(kinds)
        <= {NORMAL, UNKNOWN, CONTROL, BYTE},
        "no piece that spans words": not any(
            SPACE_MARK in text.lstrip(SPACE_MARK) for text in normal_pieces
        ),
        "a piece for each character of its pieces": set("".join(normal_pieces))
        <= normal_pieces,
    }
    if unmet := [name for name, met in requirements.items() if not met]:
        raise ValueError(
            f"{path} is not supported. The model must have {', '.join(unmet)}."
        )
    scores = [struct.unpack("<f", piece.get(_SCORE, bytes(4)))[0] for piece in pieces]
    unknown_surface = trainer.get(_UNKNOWN_SURFACE, " ⁇ ".encode()).decode()
    return PieceModel(texts, scores, kinds, trainer.get(_END_ID, 2), unknown_surface)


def _parse_settings(message: bytes) -> dict[int, int | bytes]:
    return {
        field_number: values[-1]
        for field_number, values in _parse_protobuf_fields(message).items()
    }


def _parse_protobuf_fields(message: bytes) -> dict[int, list]:
    fields, offset = defaultdict(list), 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == _VARINT:
            value, offset = _read_varint(message, offset)
        else:
            length, offset = (
                _read_varint(message, offset)
                if wire_type == _SIZED
                else (_FIXED_WIDTHS[wire_type], offset)
            )
            value = message[offset : offset + length]
            offset = offset + length
        fields[field_number].append(value)
    return fields


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = shift = 0
    while message[offset] & 0x80:
        value = value | (message[offset] & 0x7F) << shift
        shift = shift + 7
        offset = offset + 1
    return value | message[offset] << shift, offset + 1
