"""Environment and Spark configuration for the standard reports and the corpus pipeline."""

import os
import warnings

from pyspark.sql import SparkSession

BYTE_VOCABULARY_FILE = "byte_bpe_50k.json"
PIECE_VOCABULARY_FILE = "piece_bpe_32k.model"

PSEUDONYM_SECRET_CONFIG_KEY = "spark.corater.pseudonyms.secret"

# For trial runs only. This key is public, so anyone can reverse pseudonyms generated with it.
DEFAULT_PSEUDONYM_KEY = "public key for trial runs"


def get_vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"Set TOKENIZER_DIR to the folder that holds {name}.")
    return os.path.join(directory, name)


def get_pseudonym_key(spark: SparkSession) -> str:
    """Return the session's pseudonymization key, or warn and fall back to the public default."""
    if key := spark.conf.get(PSEUDONYM_SECRET_CONFIG_KEY, None):
        return key
    warnings.warn(
        f"{PSEUDONYM_SECRET_CONFIG_KEY} is not set, so pseudonyms use a public key.",
        stacklevel=2,
    )
    return DEFAULT_PSEUDONYM_KEY
