"""MinHash signatures and near-duplicate detection with locality-sensitive hashing (LSH).

A signature holds the minimum hash of a text's word shingles under each of many permutations. The
fraction of positions at which two signatures match estimates the texts' Jaccard similarity.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corater.llm.band_join import find_bucket_components, find_shared_buckets
from corater.llm.columns import apply_kernel
from corater.llm.jaccard import JaccardConfig, materialize_shingle_sets, text_node_id
from corater.llm.ragged import splitmix64
from corater.llm.shingles import SLICE_BYTES, shingle_count, compute_shingle_sets
from corater.llm.tables import join_counted, join_lookup_table, materialize_result
from corater.workspace import pin, release_materialized

# Signatures keep the low 16 bits of each minimum, so unrelated values collide 1 in 65,536 times.
BYTES_PER_HASH = 2


@dataclass(frozen=True)
class MinHash:
    """MinHash with ``bands`` times ``rows`` permutations over shingles of ``words`` words.

    Texts with Jaccard similarity j share a band with probability 1 - (1 - j^rows)^bands. With the
    defaults, that is 99.8% at 0.8 and 1.5% at 0.3.
    """

    bands: int = 20
    rows: int = 6
    words: int = 5
    seed: int = 42

    def signature(self, text: Column) -> Column:
        """Compute the binary signature of each full text.

        Texts with equal shingle sets have equal signatures, as do all texts without words.
        """
        return apply_kernel(text, self._signatures, "binary", SLICE_BYTES)

    def blank(self) -> Column:
        """Return the signature of a text without words."""
        return F.lit(b"\xff" * (self.bands * self.rows * BYTES_PER_HASH))

    def band_keys(self, signature: Column) -> Column:
        """Return one LSH bucket key for each band of a signature."""
        width = self.rows * BYTES_PER_HASH
        starts = range(1, self.bands * width, width)
        return F.array(
            *[
                F.xxhash64(F.lit(start), F.substring(signature, start, width))
                for start in starts
            ]
        )

    def _signatures(self, texts: pa.Array) -> pa.Array:
        shingle_sets = compute_shingle_sets(texts, self.words)
        non_empty = np.flatnonzero(shingle_sets.lengths)
        num_hashes = self.bands * self.rows
        keys = shingle_sets.values >> 32
        starts = shingle_sets.offsets[non_empty]
        # Multiply-add-shift: the top half of a*x + b is a strongly universal hash of a 32-bit x.
        coefficients = splitmix64(
            np.arange(1, 2 * num_hashes + 1, dtype=np.uint64)
            + (self.seed % 2**32 << 32)
        )
        minima = np.full((num_hashes, len(shingle_sets)), 0xFFFF, ">u2")
        for minimum, (factor, offset) in zip(
            minima, coefficients.reshape(num_hashes, 2)
        ):
            minimum[non_empty] = (
                np.minimum.reduceat(keys * factor + offset, starts) >> 32 & 0xFFFF
            )
        return pa.array([signature.tobytes() for signature in minima.T], pa.binary())


def with_signatures(documents: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Add each text's ``signature`` without a shuffle. Null text is treated as empty."""
    return documents.withColumn("signature", minhash.signature(F.col("text")))


def fingerprint(signature: Column) -> Column:
    """Encode a signature as lowercase hexadecimal."""
    return F.lower(F.hex(signature))


def estimate_jaccard(left: Column, right: Column) -> Column:
    """Estimate Jaccard similarity as the fraction of matching hashes in two signatures."""
    width = BYTES_PER_HASH

    def match_fraction(left_sig: Column, right_sig: Column) -> Column:
        def matches_at(start: Column) -> Column:
            return F.substring(left_sig, start, width) == F.substring(
                right_sig, start, width
            )

        starts = F.sequence(F.lit(1), F.length(left_sig), F.lit(width))
        return F.size(F.filter(starts, matches_at)) * width / F.length(left_sig)

    # Bind the signatures as lambda arguments so they are evaluated once rather than once per hash.
    return F.zip_with(F.array(left), F.array(right), match_fraction)[0]


def find_near_duplicate_groups(
    documents: DataFrame, minhash: MinHash = MinHash(), percent: int = 80
) -> DataFrame:
    """Group near-duplicate documents into connected components using MinHash LSH.

    Returns one materialized row per document: ``doc_id``, ``node``, ``n_shingles`` and
    ``component_id``, the smallest ``doc_id`` in its component.

    Texts that share a band are linked if their exact Jaccard similarity is at least ``percent``.
    There are no false positives, and a pair is missed only if no band matches. Null or empty texts
    are never linked, and long texts are not truncated. Rows with duplicate ids are each compared
    by their own text, and null ids are never chosen as a component's id. Other columns are
    ignored, and empty input gives an empty result.
    """

    def compute() -> DataFrame:
        signatures = documents.select(
            "doc_id",
            text_node_id().alias("node"),
            shingle_count(F.col("text"), minhash.words).alias("n_shingles"),
            minhash.signature(F.col("text")).alias("signature"),
        )
        return with_components(pin(signatures), documents, minhash, percent).drop(
            "signature"
        )

    return materialize_result(documents.sparkSession, compute)


def with_components(
    signatures: DataFrame,
    documents: DataFrame,
    minhash: MinHash = MinHash(),
    percent: int = 80,
) -> DataFrame:
    """Add ``component_id``, as in ``find_near_duplicate_groups``, to materialized signatures.

    ``signatures`` has the ``doc_id``, ``node`` and ``signature`` of each row of ``documents``.
    Shingles are recomputed only for texts that share a band with a different text.
    """
    config = JaccardConfig(minhash.words, percent)
    non_empty = signatures["doc_id", "node", "signature"].filter(
        F.col("signature") != minhash.blank()
    )

    def compute_component_ids() -> DataFrame:
        distinct_signatures = pin(non_empty.select("node", "signature").distinct())
        band_keys = F.explode(minhash.band_keys(F.col("signature")))
        buckets = find_shared_buckets(
            distinct_signatures.select("node", band_keys.alias("key"))
        )
        release_materialized(distinct_signatures)
        candidates = pin(buckets.select(F.col("node").alias("key")).distinct())
        roots = find_bucket_components(
            buckets,
            materialize_shingle_sets(documents, candidates, config.words),
            config.percent,
        )
        members = join_counted(
            non_empty, roots.withColumnRenamed("id", "node"), ["node"], "left"
        )
        members = members.withColumn("group_id", F.coalesce("group_id", "node"))
        groups = members.groupBy("group_id").agg(
            F.min("doc_id").alias("component_id"), F.count("*").alias("count")
        )
        duplicate_groups = pin(groups.filter("count > 1"))
        nodes = members.select(F.col("node").alias("key"), "group_id").distinct()
        return join_counted(nodes, duplicate_groups, ["group_id"]).select(
            "key", "component_id"
        )

    labelled = join_lookup_table(
        signatures,
        F.col("node"),
        materialize_result(signatures.sparkSession, compute_component_ids),
        "left",
    )
    return labelled.withColumn("component_id", F.coalesce("component_id", "doc_id"))
