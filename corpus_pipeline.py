"""Convert raw documents to shuffled token ids for training a language model.

Each stage consumes the full output of the previous stage. Its result is materialized as Parquet
in the shared directory, so losing an executor recomputes at most part of one stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from corater.llm import settings
from corater.llm.jaccard import drop_near_duplicates
from corater.llm.language import fit_language_model, filter_by_language_score
from corater.llm.mixing import mix_sources
from corater.llm.piece_model import PieceModel
from corater.llm.pieces import encode_pieces
from corater.llm.pseudonyms import pseudonymize
from corater.session import get_spark_session
from corater.workspace import pin, release_materialized

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]

# Minimum expected fraction of a document's letters that belong to a single language.
MIN_LANGUAGE_SCORE = 0.5


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, contain no letters, or have no dominant language.

    The model is trained on documents with a ``lang`` label and fills in the missing labels. If
    none are labeled, every document containing a letter is kept. Like all stages, this one
    processes full texts, drops non-document columns, and returns empty output for empty input.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    return filter_by_language_score(
        docs, fit_language_model(docs), MIN_LANGUAGE_SCORE, fill="lang"
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each cluster linked by 80% Jaccard similarity on 5-word shingles.

    Null and blank texts are not clustered and are kept. Duplicate rows are reduced to one, and a
    null id is kept only if its cluster has no other id.
    """
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with pseudonyms.

    Preserves all rows, including duplicates, and their text lengths. Null texts remain null.
    """
    return pseudonymize(docs, settings.get_pseudonym_key(spark)).select(
        *DOCUMENT_COLUMNS
    )


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Sample one shuffled epoch, weighting each source by the square root of its size.

    Upsampled copies share an id. A null source is treated as a separate source, null text counts
    as empty, and duplicate rows are sampled identically.
    """
    return mix_sources(docs.select(*DOCUMENT_COLUMNS)).select(*DOCUMENT_COLUMNS)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each row's text with its SentencePiece token ids; null text yields no tokens."""
    model = PieceModel.load(
        settings.get_vocabulary_path(settings.PIECE_VOCABULARY_FILE)
    )
    encoded_df = encode_pieces(docs.select(*DOCUMENT_COLUMNS), model)
    return encoded_df.selectExpr(
        "doc_id", "lang", "source", "size(token_ids) n_tokens", "token_ids"
    )


STAGES = [
    ("language_id", identify_language),
    ("near_duplicates", remove_near_duplicates),
    ("pseudonyms", replace_personal_data),
    ("source_mix", mix_to_target_weights),
    ("piece_encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents.parquet`` in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs, previous_docs = pin(stage(spark, docs, sf_dir)), docs
        release_materialized(previous_docs)
    return docs


def main() -> None:
    """Run the pipeline on a corpus and write the token ids as Parquet. Requires a pseudonym key."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("data", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the token ids")
    args = parser.parse_args()
    spark = get_spark_session("corpus pipeline")
    if not spark.conf.get(settings.PSEUDONYM_SECRET_CONFIG_KEY, None):
        parser.error(
            f"set {settings.PSEUDONYM_SECRET_CONFIG_KEY}, or anyone could undo the pseudonyms"
        )
    run(spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
