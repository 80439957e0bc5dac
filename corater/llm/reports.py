"""Reports that run each operator with its production settings on a full corpus table.

The corpus directory contains ``documents``, ``labels``, ``embeddings`` and ``conversations``, each
stored at ``<name>.parquet``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corater.llm import settings
from corater.llm.chats import format_chats
from corater.llm.jaccard import JaccardConfig, find_similarity_groups
from corater.llm.language import fit_language_model, with_languages
from corater.llm.likelihood import CorpusModel
from corater.llm.mixing import mix_sources
from corater.llm.neighbors import CosineIndex
from corater.llm.piece_model import PieceModel
from corater.llm.pieces import encode_and_decode
from corater.llm.pseudonyms import pseudonymize
from corater.llm.token_counts import MergeTable, with_token_counts
from corater.llm.toxicity import ENGLISH_LEXICON, fit_lexicon, with_toxicity

CONTEXT_TOKENS = 512


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample one shuffled epoch of documents, weighting sources by the square root of size."""
    return mix_sources(_read_table(spark, data_dir, "documents"))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag those exceeding a 512-token context."""
    merges = MergeTable.load(
        settings.get_vocabulary_path(settings.BYTE_VOCABULARY_FILE)
    )
    return with_token_counts(_read_texts(spark, data_dir), merges).select(
        "doc_id",
        F.zeroifnull(F.octet_length("text")).cast("bigint").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def piece_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document with SentencePiece and check whether its text round-trips."""
    model = PieceModel.load(
        settings.get_vocabulary_path(settings.PIECE_VOCABULARY_FILE)
    )
    return encode_and_decode(_read_texts(spark, data_dir), model).select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        "token_ids",
        F.sha2("decoded", 256).alias("decoded_sha256"),
        (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("round_trip"),
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each document's languages, holding out one of four folds from training."""
    held_out = _fold(4) == 2
    model = fit_language_model(
        _read_table(spark, data_dir, "documents").filter(~held_out)
    )
    return with_languages(_read_texts(spark, data_dir), model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "spans"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a lexicon, holding out one of five folds of labels."""
    texts = _read_texts(spark, data_dir)
    held_out = _fold(5) == 0
    labels = _read_table(spark, data_dir, "labels").filter(~held_out)
    lexicon = fit_lexicon(texts, labels, start=ENGLISH_LEXICON)
    predicted = (F.col("score") >= 0.5).cast("int")
    return with_toxicity(texts, lexicon).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "n_matches",
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of each embedding whose id is divisible by 50."""
    embeddings = _read_table(spark, data_dir, "embeddings")
    return CosineIndex.build(embeddings, k=5).search(
        embeddings.filter("vec_id % 50 = 0")
    )


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents with 4-word shingle Jaccard similarity >= 85%."""
    groups = find_similarity_groups(
        _read_texts(spark, data_dir), JaccardConfig(words=4, percent=85)
    )
    return groups.select("doc_id", "n_shingles", "component_id")


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format conversations as ChatML with loss spans, dropping duplicates and prefixes."""
    return format_chats(_read_table(spark, data_dir, "conversations"))


def pseudonymized_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the PII in each document's text with pseudonyms."""
    return pseudonymize(_read_texts(spark, data_dir), settings.get_pseudonym_key(spark))


def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under a context tree, holding out one of seven folds."""
    texts = _read_texts(spark, data_dir)
    held_out = _fold(7) == 2
    model = CorpusModel.fit(texts.filter(~held_out))
    return model.score(texts).select(
        *["doc_id", held_out.alias("held_out"), "n_tokens", "n_known"],
        F.lit(model.n_tokens).cast("bigint").alias("train_tokens"),
        *["base_score", "score", "n_bytes", "bits_per_byte"],
    )


def _read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_table(spark, data_dir, "documents").select("doc_id", "text")


def _fold(n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % n_folds
