"""Score texts by their likelihood under a corpus model, to detect junk and out-of-domain text.

The model is a weighted context tree over bytes, with an add-one smoothed unigram model as its
baseline. Both use the same *tokens*: the text is split on ASCII whitespace, A to Z are lowercased,
and an end-of-text token is appended. The tree encodes each word followed by a space and the
end-of-text token as a line feed, so both models assign probabilities to the same event. Both are
stored in Spark tables and grow with the corpus.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corater.llm.context_tree import ContextTree
from corater.llm.ragged import Ragged, splitmix64
from corater.llm.tables import materialize_result
from corater.llm.text_keys import KeyLookup, count_keys, summarize_values
from corater.workspace import pin

CONTEXT_BYTES = 4

_END_MARKER = "\n"
_TOTALS_SCHEMA = (
    "n_tokens bigint, n_known bigint, log_counts double, n_bytes bigint, bits double"
)


@dataclass(frozen=True)
class CorpusModel:
    """A context ``tree`` and a materialized ``vocabulary`` of token hash (``key``) and ``count``."""

    tree: ContextTree
    vocabulary: DataFrame
    n_tokens: int
    n_distinct: int

    @classmethod
    def fit(cls, documents: DataFrame, depth: int = CONTEXT_BYTES) -> "CorpusModel":
        """Count every token and byte of every ``text``, with contexts of up to ``depth`` bytes.

        Null text is treated as empty, and duplicate rows are all counted. A model fitted on empty
        input assigns 8 bits to every byte.
        """
        tree = ContextTree.fit(
            count_keys(documents, partial(grams, depth=depth)), depth
        )
        vocabulary = materialize_result(
            documents.sparkSession, lambda: count_keys(documents, token_hashes)
        )
        vocab_stats = vocabulary.agg(F.zeroifnull(F.sum("count")), F.count("*")).first()
        return cls(tree, vocabulary, *vocab_stats)

    def score(self, documents: DataFrame) -> DataFrame:
        """Score the full text of each ``doc_id`` and ``text`` row, returning one row per input.

        ``score`` is the log10 probability under the tree, and ``bits_per_byte`` is the code length
        divided by the ``n_bytes`` encoded. ``n_known`` counts how many of the ``n_tokens`` were
        seen in training. ``base_score`` is the log10 probability of all tokens under add-one
        smoothing, with one extra bucket for out-of-vocabulary tokens.

        A null or blank text consists of just the end-of-text token. Rows with null or duplicate
        ids are preserved, identical texts get identical scores, other columns are ignored, and
        empty input gives an empty result.
        """
        lookups = [
            KeyLookup(
                token_hashes,
                lambda _: self.vocabulary.withColumnRenamed("count", "value"),
            ),
            KeyLookup(partial(grams, depth=self.tree.depth), self._code_lengths),
        ]
        totals = materialize_result(
            documents.sparkSession,
            lambda: summarize_values(
                documents, lookups, _compute_totals, _TOTALS_SCHEMA
            ),
        )
        log_denominator = math.log10(self.n_tokens + self.n_distinct + 1)
        return totals.select(
            *["doc_id", "n_tokens", "n_known"],
            (F.col("log_counts") - F.col("n_tokens") * log_denominator).alias(
                "base_score"
            ),
            (F.col("bits") * -math.log10(2)).alias("score"),
            "n_bytes",
            (F.col("bits") / F.col("n_bytes")).alias("bits_per_byte"),
        )

    def _code_lengths(self, requests: DataFrame) -> DataFrame:
        distinct_keys = pin(requests.select("key").distinct())
        return self.tree.code_lengths(distinct_keys).withColumnRenamed("bits", "value")


def token_hashes(texts: pa.Array) -> Ragged:
    """Compute a 64-bit hash of every token of each text, processing eight bytes at a time."""
    tokens = _tokenize(texts)
    token_bytes = Ragged.utf8(tokens.flatten())
    lengths = token_bytes.lengths
    chunks = Ragged.ranges(np.zeros_like(lengths), (lengths >> 3) + 1)
    token_indices = chunks.owners()
    remaining_bytes = lengths[token_indices] - 8 * chunks.values
    excess_bits = 8 * np.maximum(8 - remaining_bytes, 0).view(np.uint64)
    chunk_values = (
        _byte_windows(token_bytes.values)[
            token_bytes.offsets[1:][token_indices] - remaining_bytes
        ]
        >> excess_bits
    )
    hashes = chunks.holding(
        splitmix64(chunk_values + splitmix64(remaining_bytes.view(np.uint64)))
    ).sums()
    return Ragged.of_lengths(
        hashes.view(np.int64), np.asarray(pc.list_value_length(tokens))
    )


def grams(texts: pa.Array, depth: int) -> Ragged:
    """Pack each byte with the ``depth`` bytes before it, left-padding texts with line feeds."""
    normalized = pc.binary_join(_tokenize(texts), " ")
    padded = Ragged.utf8(
        pc.binary_join_element_wise(_END_MARKER * depth, normalized, _END_MARKER, "")
    )
    windows = _byte_windows(padded.values)[:-1] >> 8 * (7 - depth)
    is_within_text = np.ones(len(windows), bool)
    is_within_text[padded.offsets[1:, None] - np.arange(1, depth + 1)] = False
    return Ragged.of_lengths(
        windows[is_within_text].view(np.int64), padded.lengths - depth
    )


def _byte_windows(buffer: np.ndarray) -> np.ndarray:
    """Return the 8-byte window at each offset as a big-endian integer, zero-padded at the end."""
    return np.ndarray(len(buffer) + 1, ">u8", np.pad(buffer, (0, 8)), strides=(1,))


def _tokenize(texts: pa.Array) -> pa.ListArray:
    """Split each text into words, followed by an empty end-of-text token."""
    lowered = pc.ascii_lower(texts.cast(pa.string()).fill_null(""))
    terminated = pc.binary_join_element_wise(lowered, " ", "")
    return pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(terminated))


def _compute_totals(counts: Ragged, bits: Ragged) -> dict[str, np.ndarray]:
    return {
        "n_tokens": counts.lengths,
        "n_known": counts.holding((counts.values > 0).astype(np.int64)).sums(),
        "log_counts": counts.holding(np.log10(counts.values + 1)).sums(),
        "n_bytes": bits.lengths,
        "bits": bits.sums(),
    }
