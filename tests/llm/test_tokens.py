"""Tests that token counts and piece IDs match the tokenizers and SentencePiece libraries."""

import random
import struct
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from corater.llm import reports, settings
from corater.llm.piece_model import NORMAL, UNKNOWN, PieceModel
from corater.llm.piece_search import PieceAutomaton
from corater.llm.pieces import PieceDecoder, PieceEncoder, decode_pieces, encode_pieces
from corater.llm.token_counts import MergeTable, TokenCounter, with_token_counts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    generate_long_text,
    create_texts_df,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_rows, query_duckdb

EDGE_CASE_TEXT_STRATEGY = st.text("   \n\t'''stmdrevlaa01.=é梦😀▁", max_size=70)
TEXT_BATCH_STRATEGY = st.lists(
    st.one_of(EDGE_CASE_TEXT_STRATEGY, st.text(max_size=30)), min_size=1, max_size=8
)


@pytest.fixture(scope="module")
def merges():
    return MergeTable.load(settings.get_vocabulary_path(settings.BYTE_VOCABULARY_FILE))


@pytest.fixture(scope="module")
def true_counts():
    tokenizer = Tokenizer.from_file(
        settings.get_vocabulary_path(settings.BYTE_VOCABULARY_FILE)
    )
    return lambda texts: [len(tokenizer.encode(text or "")) for text in texts]


@pytest.fixture(scope="module")
def counter(merges):
    return TokenCounter(merges)


@pytest.fixture(scope="module")
def model():
    return PieceModel.load(settings.get_vocabulary_path(settings.PIECE_VOCABULARY_FILE))


@pytest.fixture(scope="module")
def library(model):
    return SentencePieceProcessor(model_proto=model.content)


@pytest.fixture(scope="module")
def encoder(model):
    return PieceEncoder(model, PieceAutomaton.of(model))


@examples(deadline=None, max_examples=300)
@given(texts=TEXT_BATCH_STRATEGY)
def test_token_counts_match_reference_tokenizer(counter, true_counts, texts):
    assert counter(pa.array(texts)).to_pylist() == true_counts(texts)


@examples(deadline=None, max_examples=300)
@given(texts=TEXT_BATCH_STRATEGY)
def test_encoding_matches_sentencepiece(encoder, library, texts):
    assert encoder(pa.array(texts)).to_pylist() == library.encode(texts)


def test_token_counts_handle_edge_cases_and_conflicting_columns(
    spark, merges, true_counts
):
    texts = [*EDGE_CASE_TEXTS, generate_long_text(), *EDGE_CASE_TEXTS]
    counts_df = with_token_counts(
        with_conflicting_columns(create_texts_df(spark, texts), "n_tokens"), merges
    )
    assert_conflicting_columns_preserved(counts_df)
    assert_same_rows(
        counts_df.select("doc_id", "n_tokens"), enumerate(true_counts(texts))
    )


def test_round_trip_handles_edge_cases_and_conflicting_columns(spark, model, library):
    texts = [*EDGE_CASE_TEXTS, generate_long_text(), *EDGE_CASE_TEXTS]
    documents_df = with_conflicting_columns(
        create_texts_df(spark, texts), "token_ids", "decoded"
    )
    decoded_df = decode_pieces(encode_pieces(documents_df, model), model)
    assert_conflicting_columns_preserved(decoded_df)
    texts = [text or "" for text in texts]
    expected = [
        (doc_id, tuple(library.encode(text)), text) for doc_id, text in enumerate(texts)
    ]
    assert (
        sorted(collect_rows(decoded_df.select("doc_id", "token_ids", "decoded")))
        == expected
    )


def test_invalid_utf8_counts_as_replacement_characters(spark, merges, true_counts):
    # The bytes are intentionally invalid UTF-8.
    invalid_df = spark.sql("SELECT 1 AS doc_id, string(X'61FF62') AS text")
    assert [with_token_counts(invalid_df, merges).first().n_tokens] == true_counts(
        ["a�b"]
    )


def test_empty_input_returns_empty_output(spark, merges, model):
    documents_df = with_token_counts(create_texts_df(spark, []), merges)
    assert decode_pieces(encode_pieces(documents_df, model), model).isEmpty()


def test_decoder_handles_null_special_and_out_of_range_ids(model, library):
    word_id = library.piece_to_id("▁the")
    id_lists = pa.array(
        [None, [], [1, word_id, word_id, 2], [word_id, None, -1, 10**6], [3 + 0xFF]]
    )
    decoded = PieceDecoder(model)(id_lists).to_pylist()
    assert decoded == ["", "", "the the", "the" + " ⁇ " * 3, "�"]


def field(field_number, payload):
    return bytes([field_number << 3 | 2, len(payload)]) + payload


@pytest.mark.parametrize("crossing", [[], ["a▁b"]])
def test_unigram_model_selects_highest_scoring_segmentation(tmp_path, crossing):
    # The vocabulary and its scores are synthetic.
    rng = random.Random(3)
    multi_char_pieces = {
        "".join(rng.choices("abc", k=rng.randint(2, 5))) for _ in range(60)
    }
    pieces = ["<unk>", *"▁abc", "▁a", "▁ab", *sorted(multi_char_pieces), *crossing]
    entries = [
        field(1, piece.encode())
        + b"\x15"
        + struct.pack("<f", -(2 ** rng.uniform(1, 4)))
        + bytes([0x18, NORMAL if piece_id else UNKNOWN])
        for piece_id, piece in enumerate(pieces)
    ]
    path = tmp_path / "tiny.model"
    path.write_bytes(b"".join(field(1, entry) for entry in entries))
    model = PieceModel.load(str(path))
    texts = [
        "".join(rng.choices("aaabbbcc xy", k=rng.randrange(40))) for _ in range(200)
    ]
    texts.append("".join(rng.choices("abc", k=300)))
    actual = PieceEncoder(model, PieceAutomaton.of(model))(pa.array(texts)).to_pylist()
    expected = SentencePieceProcessor(model_proto=model.content).encode(texts)
    # Ignore order: permutations of the same pieces have equal scores, so either is optimal.
    assert list(map(sorted, actual)) == list(map(sorted, expected))
    decoder = PieceDecoder(model)
    assert decoder(pa.array(actual)).equals(decoder(pa.array(expected)))


def test_rejects_unsupported_vocabulary_types(model, tmp_path):
    with pytest.raises(ValueError, match="byte-level"):
        MergeTable.load(settings.get_vocabulary_path("word_bpe_49k.json"))
    word_model_path = tmp_path / "words.model"
    word_model_path.write_bytes(model.content + field(2, b"\x18\x03"))
    with pytest.raises(ValueError, match="unigram or BPE"):
        PieceModel.load(str(word_model_path))


def test_vocabulary_path_requires_directory(monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    assert Path(settings.get_vocabulary_path("a.json", "models")) == Path(
        "models/a.json"
    )
    with pytest.raises(ValueError, match="TOKENIZER_DIR"):
        settings.get_vocabulary_path("a.json")


def test_reports_cover_every_document(spark, small_dir, true_counts, library):
    doc_ids, texts = zip(*query_duckdb("SELECT doc_id, text FROM documents", small_dir))
    counts = zip(doc_ids, texts, true_counts(texts))
    expected = [
        (doc_id, len(text.encode()), n_tokens, n_tokens > 512)
        for doc_id, text, n_tokens in counts
    ]
    assert_same_rows(reports.token_counts(spark, small_dir), expected)
    encoded_df = reports.piece_encoding(spark, small_dir).select(
        "doc_id", "token_ids", "round_trip"
    )
    assert_same_rows(
        encoded_df,
        [(doc_id, library.encode(text), True) for doc_id, text in zip(doc_ids, texts)],
    )
