"""Parse the vocabulary and settings from a SentencePiece ``.model`` file."""

import io
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

# Piece types, model types and field numbers, as defined by the SentencePiece protobuf schema.
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
UNIGRAM, BPE = 1, 2
_PIECE, _TRAINER, _NORMALIZER = 1, 2, 3
_PIECE_TEXT, _PIECE_SCORE, _PIECE_KIND = 1, 2, 3
_MODEL_KIND, _SPACE_AS_SUFFIX = 3, 24
_DUMMY_PREFIX_FIELD = 3


@dataclass(frozen=True)
class PieceModel:
    """A parsed model: ``pieces``, ``scores`` and ``kinds`` indexed by id, plus the raw ``content``."""

    content: bytes
    pieces: tuple[str, ...]
    scores: tuple[float, ...]
    kinds: tuple[int, ...]
    merges_pairs: bool
    adds_prefix: bool

    @classmethod
    def load(cls, path: str) -> "PieceModel":
        """Read a unigram or BPE model whose pieces are all built from its single characters."""
        content = Path(path).read_bytes()
        fields = list(_iter_protobuf_fields(content))
        entries = [
            dict(_iter_protobuf_fields(value))
            for number, value in fields
            if number == _PIECE
        ]
        trainer, normalizer = (
            dict(
                _iter_protobuf_fields(
                    b"".join(value for number, value in fields if number == spec_field)
                )
            )
            for spec_field in (_TRAINER, _NORMALIZER)
        )
        model = cls(
            content,
            tuple(entry[_PIECE_TEXT].decode() for entry in entries),
            tuple(
                struct.unpack("<f", entry.get(_PIECE_SCORE, bytes(4)))[0]
                for entry in entries
            ),
            tuple(entry.get(_PIECE_KIND, NORMAL) for entry in entries),
            trainer.get(_MODEL_KIND) == BPE,
            bool(normalizer.get(_DUMMY_PREFIX_FIELD, True)),
        )
        normal_pieces = model.ids(NORMAL)
        if (
            trainer.get(_MODEL_KIND, UNIGRAM) not in (UNIGRAM, BPE)
            or trainer.get(_SPACE_AS_SUFFIX)
            or not {NORMAL, UNKNOWN, CONTROL, BYTE} >= set(model.kinds)
            or not normal_pieces.keys() >= set("".join(normal_pieces))
        ):
            raise ValueError(f"{path} is not a plain unigram or BPE model")
        return model

    @property
    def unknown(self) -> int:
        """The id of the unknown piece, used for out-of-vocabulary text."""
        return self.kinds.index(UNKNOWN)

    def ids(self, kind: int) -> dict[str, int]:
        """Return a piece-to-id mapping for the pieces of the given kind."""
        return {
            piece: piece_id
            for piece_id, piece in enumerate(self.pieces)
            if self.kinds[piece_id] == kind
        }


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the number and value of each field in a serialized protobuf message."""
    stream = io.BytesIO(message)

    def read_varint() -> int:
        byte = stream.read(1)[0]
        return byte if byte < 128 else byte - 128 + (read_varint() << 7)

    while stream.tell() < len(message):
        number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield number, read_varint()
        else:
            yield number, stream.read({1: 8, 5: 4}.get(wire_type) or read_varint())
