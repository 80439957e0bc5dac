"""SentencePiece encoding and decoding.

Texts are normalised and split into words, and each distinct word in a batch is segmented once by
``piece_search``. The token ids match those produced by the ``sentencepiece`` library.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from corater.llm.columns import (
    Kernel,
    apply_kernel_with_setup,
    to_struct_array,
    sanitize_utf8,
)
from corater.llm.piece_model import BYTE, CONTROL, NORMAL, UNKNOWN, PieceModel
from corater.llm.piece_search import PieceAutomaton, Segmenter
from corater.llm.ragged import CharacterLookupTable, Ragged
from corater.llm.tables import with_struct_fields

# The marker for a space within a piece, and the decoded text of the unknown piece.
SPACE_MARKER = "▁"
UNKNOWN_TEXT = " ⁇ "

# Encoding needs about 40x the input size in memory, and earlier jobs often leave little free.
SLICE_BYTES = 1 << 20


def encode_pieces(documents: DataFrame, model: PieceModel) -> DataFrame:
    """Add ``token_ids``, the encoding of each full text without BOS or EOS tokens.

    A null or empty text yields an empty array. Out-of-vocabulary characters fall back to bytes
    if the model has byte pieces; otherwise each run of them becomes one unknown piece. Rows are
    encoded independently, with no shuffle.
    """
    automaton = PieceAutomaton.of(model)
    ids = apply_kernel_with_setup(
        sanitize_utf8(),
        lambda: PieceEncoder(model, automaton),
        "array<int>",
        SLICE_BYTES,
    )
    return documents.withColumn("token_ids", ids)


def decode_pieces(encoded_df: DataFrame, model: PieceModel) -> DataFrame:
    """Add ``decoded``, the text decoded from each row's ``token_ids``.

    A null array decodes to an empty string, and a null or out-of-range id to the unknown piece.
    Control pieces are dropped, and invalid UTF-8 bytes become U+FFFD. A round trip returns the
    normalised text, so a literal ``▁`` decodes to a space.
    """
    texts = apply_kernel_with_setup(
        F.col("token_ids"), lambda: PieceDecoder(model), "string"
    )
    return encoded_df.withColumn("decoded", texts)


def encode_and_decode(documents: DataFrame, model: PieceModel) -> DataFrame:
    """Add both ``token_ids`` and ``decoded``, with one Python worker per task instead of two."""
    automaton = PieceAutomaton.of(model)

    def make_kernel() -> Kernel:
        encode = PieceEncoder(model, automaton)
        decode = PieceDecoder(model)

        def round_trip(texts: pa.Array) -> pa.Array:
            ids = encode(texts)
            return to_struct_array(token_ids=ids, decoded=decode(ids))

        return round_trip

    result = apply_kernel_with_setup(
        sanitize_utf8(), make_kernel, "token_ids array<int>, decoded string"
    )
    return with_struct_fields(documents, result)


class PieceEncoder:
    """Encodes a batch of texts, using the ``sentencepiece`` library only for normalisation."""

    def __init__(self, model: PieceModel, automaton: PieceAutomaton):
        self._normalize = SentencePieceProcessor(model_proto=model.content).normalize
        self._segment = Segmenter(model, automaton)
        self._unknown = model.unknown
        self._byte_ids = np.array(
            [token_id for _, token_id in sorted(model.ids(BYTE).items())]
        )
        multichar_pieces = [piece for piece in model.ids(NORMAL) if len(piece) > 1]
        self._joins_others = CharacterLookupTable(
            set("".join(multichar_pieces)).__contains__
        )
        self._cuts_at_spaces = not any(
            SPACE_MARKER in piece.lstrip(SPACE_MARKER) for piece in multichar_pieces
        )

    def __call__(self, texts: pa.Array) -> pa.Array:
        normalized = map(self._normalize, texts.fill_null("").to_pylist())
        characters = Ragged.code_points(pa.array(normalized, pa.large_string()))
        word_starts = np.flatnonzero(self._opens_word(characters))
        word_offsets = np.append(word_starts, len(characters.values))
        unique_words, word_indices = Ragged(characters.values, word_offsets).distinct()
        ids = self._with_bytes(*self._segment(unique_words)).take(word_indices)
        offsets = ids.offsets[np.searchsorted(word_starts, characters.offsets)]
        ids, is_unknown = (
            Ragged(ids.values.astype(np.int32), offsets),
            ids.values == self._unknown,
        )
        return ids.keep(ids.opens() | ~(is_unknown & np.roll(is_unknown, 1))).to_lists()

    def _opens_word(self, characters: Ragged) -> np.ndarray:
        """Return a mask of word starts, the boundaries that no piece can span.

        These fall before spaces and around characters that occur in no multi-character piece.
        """
        is_space = (characters.values == ord(SPACE_MARKER)) & self._cuts_at_spaces
        is_standalone = self._joins_others(characters.values) == 0
        is_first_space = is_space & ~np.roll(is_space, 1)
        return (
            characters.opens()
            | is_first_space
            | is_standalone
            | np.roll(is_standalone, 1)
        )

    def _with_bytes(self, ids: Ragged, characters: np.ndarray) -> Ragged:
        """Apply byte fallback to unknown characters if the model has byte pieces."""
        if not len(self._byte_ids):
            return ids
        is_unknown = ids.values == self._unknown
        unknown_bytes = Ragged.utf8(
            pa.array(map(chr, characters[is_unknown].tolist()), pa.string())
        )
        repeats = np.ones(len(is_unknown), np.int64)
        repeats[is_unknown] = unknown_bytes.lengths
        expanded_ids = np.repeat(ids.values, repeats)
        expanded_ids[expanded_ids == self._unknown] = self._byte_ids[
            unknown_bytes.values
        ]
        return Ragged.of_lengths(expanded_ids, ids.holding(repeats).sums())


class PieceDecoder:
    """Decodes a batch of token id arrays."""

    def __init__(self, model: PieceModel):
        self._spellings = pa.array(
            map(_piece_to_bytes, model.pieces, model.kinds), pa.binary()
        )
        self._unknown = model.unknown
        self._prefix = b" " if model.adds_prefix else b""

    def __call__(self, id_lists: pa.Array) -> pa.Array:
        rows = Ragged.from_lists(id_lists)
        in_vocabulary = (rows.values >= 0) & (rows.values < len(self._spellings))
        ids = np.where(in_vocabulary, rows.values, self._unknown).astype(np.int32)
        row_bytes = pc.binary_join(
            rows.holding(self._spellings.take(ids)).to_lists(), b""
        )
        texts = [row.removeprefix(self._prefix) for row in row_bytes.to_pylist()]
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())


def _piece_to_bytes(piece: str, kind: int) -> bytes:
    if kind == BYTE:
        return bytes.fromhex(piece[3:5])
    return (
        {CONTROL: "", UNKNOWN: UNKNOWN_TEXT}
        .get(kind, piece.replace(SPACE_MARKER, " "))
        .encode()
    )
