"""Load the vocabulary from a SentencePiece BPE model file."""

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

# Field numbers and enum values from the model file's protobuf schema.
PIECE = 1
TRAINER = 2
NORMALIZER = 3
DENORMALIZER = 5
PIECE_TEXT, PIECE_SCORE, PIECE_KIND = 1, 2, 3
MODEL_TYPE = 3
SPACE_AS_SUFFIX = 24
BYTE_FALLBACK = 35
UNKNOWN_SURFACE = 44
BEGIN_PIECE, END_PIECE = 46, 47
CHARACTER_MAP = 2
DUMMY_PREFIX = 3
SQUEEZE_SPACES = 4
ESCAPE_SPACES = 5
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
BPE = 2

SPACE_MARK = "▁"


@dataclass(frozen=True)
class PieceModel:
    """Each piece's text, score and kind, indexed by id. Texts use plain spaces, not `SPACE_MARK`."""

    pieces: list[str]
    scores: list[float]
    kinds: list[int]
    begin_id: int | None
    end_id: int | None
    dummy_prefix: bool
    unknown_surface: bytes


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = shift = 0
    while True:
        value |= (message[offset] & 0x7F) << shift
        offset, shift = offset + 1, shift + 7
        if message[offset - 1] < 0x80:
            return value, offset


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, offset = _read_varint(message, offset)
        else:
            size, offset = (
                _read_varint(message, offset)
                if wire_type == 2
                else ({1: 8, 5: 4}[wire_type], offset)
            )
            value = message[offset : offset + size]
            offset = offset + size
        yield field_number, value


def load_model(path: str | Path) -> PieceModel:
    """Load a model from a local file on the driver.

    Raises `ValueError` if the model uses options that cannot be reproduced exactly.
    """
    fields = list(_iter_protobuf_fields(Path(path).read_bytes()))
    entries = [
        dict(_iter_protobuf_fields(value))
        for field_number, value in fields
        if field_number == PIECE
    ]
    trainer, normalizer, denormalizer = (
        dict(_iter_protobuf_fields(dict(fields).get(spec, b"")))
        for spec in (TRAINER, NORMALIZER, DENORMALIZER)
    )
    kinds = [entry.get(PIECE_KIND, NORMAL) for entry in entries]
    requirements = {
        "be of type BPE": trainer.get(MODEL_TYPE) == BPE,
        "fall back to bytes": trainer.get(BYTE_FALLBACK),
        "mark spaces": normalizer.get(ESCAPE_SPACES, True),
        "put spaces before words": not trainer.get(SPACE_AS_SUFFIX),
        "keep repeated spaces": not normalizer.get(SQUEEZE_SPACES, True),
        "map no characters": not (
            normalizer.get(CHARACTER_MAP) or denormalizer.get(CHARACTER_MAP)
        ),
        "have no user-defined or unused pieces": set(kinds)
        <= {NORMAL, UNKNOWN, CONTROL, BYTE},
    }
    if unmet := [
        requirement for requirement, is_met in requirements.items() if not is_met
    ]:
        raise ValueError(f"the model in {path} must {', '.join(unmet)}")
    piece_ids = {entry[PIECE_TEXT]: piece_id for piece_id, entry in enumerate(entries)}
    return PieceModel(
        pieces=[
            entry[PIECE_TEXT].decode().replace(SPACE_MARK, " ") for entry in entries
        ],
        scores=[
            struct.unpack("<f", entry.get(PIECE_SCORE, bytes(4)))[0]
            for entry in entries
        ],
        kinds=kinds,
        begin_id=piece_ids.get(trainer.get(BEGIN_PIECE, b"<s>")),
        end_id=piece_ids.get(trainer.get(END_PIECE, b"</s>")),
        dummy_prefix=bool(normalizer.get(DUMMY_PREFIX, True)),
        unknown_surface=trainer.get(UNKNOWN_SURFACE, " ⁇ ".encode()),
    )
