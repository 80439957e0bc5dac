"""Byte-level context-tree weighting (Willems, Shtarkov and Tjalkens, 1995) on DataFrames.

Each byte is modelled as eight binary decisions, most significant bit first. A *node* is a context
of preceding bytes plus the bits seen so far in the current byte. It counts the zeros and ones that
followed, and its Krichevsky-Trofimov (KT) estimate for a bit is (count + 1/2) / (total + 1). A
node's weighted probability is the mean of its KT probability and the product of the weighted
probabilities of its children, which have one more byte of context.

Both terms depend only on the counts, not on bit order, so each level is a single aggregation of
its child level, with no pruning. An *n-gram* is a context followed by one byte, encoded as a
big-endian integer. A node's key replaces that last byte with a 1 followed by the bits seen so far.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corater.llm.tables import materialize_result
from corater.operators.sizing import fits_broadcast
from corater.operators.skew import Stripes, compute_lookup_salts, salted_join

# An n-gram must fit in a signed 64-bit integer.
MAX_DEPTH = 6


@dataclass(frozen=True)
class ContextTree:
    """A context tree in which ``levels[d]`` holds the materialized nodes with d bytes of context.

    Each ``node`` has ``zeros`` and ``ones`` counts and a ``share``: the posterior probability that
    no longer context matters, used as the mixture weight of its own estimate in predictions.
    """

    levels: Sequence[DataFrame]

    @property
    def depth(self) -> int:
        """The maximum context length, in bytes."""
        return len(self.levels) - 1

    @classmethod
    def fit(cls, ngrams: DataFrame, depth: int) -> "ContextTree":
        """Fit the tree on n-gram counts (``key``, ``count``) with ``depth`` bytes of context."""
        if not 0 <= depth <= MAX_DEPTH:
            raise ValueError(f"The depth must be from 0 to {MAX_DEPTH}, not {depth}")
        child_level = _decisions(ngrams).selectExpr(
            "deepest AS node",
            "count * (1 - bit) AS zeros",
            "count * bit AS ones",
            "double(NULL) AS weighted",
        )
        levels = []
        for context_length in range(depth, -1, -1):
            level = _compute_weighted_level(child_level, context_length)
            child_level = materialize_result(ngrams.sparkSession, lambda: level)
            levels.insert(0, child_level.drop("weighted"))
        return cls(levels)

    def code_lengths(self, ngrams: DataFrame) -> DataFrame:
        """Return the code length in ``bits`` of the last byte of each n-gram (``key``).

        ``ngrams`` must be distinct and materialized. A bit's probability is the ratio of the root's
        weighted probability with and without it. This is a mixture of the estimates along its
        context path, where unseen nodes predict 1/2. Scoring does not update the counts, so texts
        can be scored in any order.
        """
        decisions = _decisions(ngrams)
        predictions = decisions.withColumn("chance", F.lit(0.5))
        kt_estimate = F.expr("(if(bit = 1, ones, zeros) + 0.5d) / (zeros + ones + 1)")
        mixture = F.col("share") * kt_estimate + (1 - F.col("share")) * F.col("chance")
        for context_length, level in reversed(list(enumerate(self.levels))):
            node = _truncate_context(F.col("deepest"), context_length)
            # The deepest level has at most 256 n-grams per node, so it needs no salting.
            salts = Stripes.none()
            if context_length < self.depth and not fits_broadcast(level):
                salts = compute_lookup_salts(
                    decisions.withColumn("node", node), ["node"]
                )
            joined = salted_join(
                predictions.withColumn("node", node), level, ["node"], "left", salts
            )
            predictions = joined.select(
                *decisions.columns, F.coalesce(mixture, "chance").alias("chance")
            )
        return predictions.groupBy("key").agg((-F.sum(F.log2("chance"))).alias("bits"))


def log_gamma(value: Column) -> Column:
    """Compute log-gamma to ten decimals for values >= 1/2, via Stirling's series at value + 8."""
    shifted = value + 8
    series = (
        1 / 12 - (1 / 360 - 1 / (1260 * shifted * shifted)) / (shifted * shifted)
    ) / shifted
    shift_correction = F.log(math.prod(value + offset for offset in range(8)))
    return (
        (shifted - 0.5) * F.log(shifted)
        - shifted
        + math.log(2 * math.pi) / 2
        + series
        - shift_correction
    )


def _decisions(ngrams: DataFrame) -> DataFrame:
    """Explode each n-gram into one row per ``bit`` of its last byte, with its ``deepest`` node."""
    return ngrams.select(
        "*", F.explode(F.lit(list(range(8)))).alias("later")
    ).selectExpr(
        *ngrams.columns,
        "(key & ~255) | shiftright(key & 255 | 256, later + 1) AS deepest",
        "int(shiftright(key, later) & 1) AS bit",
    )


def _truncate_context(node: Column, context_length: int) -> Column:
    return node.bitwiseAND(256 ** (context_length + 1) - 1)


def _compute_weighted_level(child_level: DataFrame, context_length: int) -> DataFrame:
    """Aggregate child nodes to ``context_length`` bytes of context. ``weighted`` is a natural log."""
    zeros, ones, kt_log_prob, child_log_prob = map(
        F.col, ("zeros", "ones", "own", "deeper")
    )
    log_beta = (
        log_gamma(zeros + 0.5) + log_gamma(ones + 0.5) - log_gamma(zeros + ones + 1.0)
    )
    log_mean = (
        F.greatest(kt_log_prob, child_log_prob)
        + F.log1p(F.exp(-F.abs(kt_log_prob - child_log_prob)))
        - math.log(2)
    )
    return (
        child_level.groupBy(
            _truncate_context(F.col("node"), context_length).alias("node")
        )
        .agg(
            *map(F.expr, ("sum(zeros) zeros", "sum(ones) ones", "sum(weighted) deeper"))
        )
        .withColumn("own", log_beta - math.log(math.pi))
        .select(
            *["node", "zeros", "ones"],
            F.coalesce(1 / (1 + F.exp(child_log_prob - kt_log_prob)), F.lit(1.0)).alias(
                "share"
            ),
            F.coalesce(log_mean, kt_log_prob).alias("weighted"),
        )
    )
