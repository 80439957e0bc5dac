"""Mix sources to target weights by Poisson replication.

A source's weight determines how often its documents appear on average. Each document's copy count
is sampled from the Poisson distribution with that mean, by evaluating the inverse CDF at a hash of
the document. Sampling therefore depends only on the row and its source's rate: no source has to be
collected or sorted, and task retries are deterministic.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corater.functions.numbers import unit_hash
from corater.llm.tables import unpack_row
from corater.operators.skew import explode_range, salted_join, estimate_task_count
from corater.workspace import pin

# Beyond this many standard deviations from the mean, probability is negligible in double precision.
TAIL_DEVIATIONS = 8

# Up to this mean the CDF is accumulated from zero; above it, from the lower tail cutoff.
SUMMED_FROM_ZERO = 200

# Above this repetition rate, each document's copies are generated across several tasks.
COPIES_PER_TASK = 4_096


@dataclass(frozen=True)
class MixtureConfig:
    """Target composition and size of the mixture.

    ``weights`` gives each source's share of the characters and need not be normalized. Unlisted
    sources get zero weight, and the key ``None`` matches documents with a null source. Without
    ``weights``, shares are proportional to source size to the power of 1 / ``temperature``, which
    flattens the distribution. The expected output size is ``epochs`` times the corpus size.
    """

    weights: Mapping[str | None, float] | None = None
    temperature: float = 2.0
    epochs: float = 1.0
    seed: int = 42

    def __post_init__(self) -> None:
        values = [self.epochs, *(self.weights or {}).values()]
        if self.temperature <= 0 or not all(0 <= value < math.inf for value in values):
            raise ValueError(
                f"Need a positive temperature and finite amounts from 0 on: {self}"
            )


def compute_repetition_rates(
    documents: DataFrame, config: MixtureConfig = MixtureConfig()
) -> DataFrame:
    """Compute each ``source``'s ``size``, target ``share`` and mean copies per document (``rate``).

    A document's size is its character count plus one for the separator that follows it in training,
    so null and empty texts have size 1. The weight of a source without documents is redistributed
    among the others.
    """
    size = F.sum(F.zeroifnull(F.length("text")) + 1)
    source_sizes = pin(documents.groupBy("source").agg(size.alias("size")))
    weight = _weight(config)
    total_size, total_weight = source_sizes.agg(F.sum("size"), F.sum(weight)).first()
    share = weight / (total_weight or 1.0)
    rate = share * config.epochs * (total_size or 0) / F.col("size")
    return source_sizes.withColumns({"share": share, "rate": rate})


def mix_sources(
    documents: DataFrame, config: MixtureConfig = MixtureConfig()
) -> DataFrame:
    """Replicate each document by its sampled copy count and shuffle the result globally.

    Adds ``copy`` (1-based) and ``shuffle_key``, by which the rows are sorted within and across
    partitions; existing columns with those names are replaced. Null is treated as a separate
    source. Rows with the same ``doc_id``, ``source`` and ``text`` get the same copy count. Returns
    no rows if the input is empty or all its sources have zero weight.
    """
    rates = compute_repetition_rates(documents, config)
    source_key = F.xxhash64("source").alias("source_key")
    document_hash = F.xxhash64(F.lit(config.seed), "doc_id", "source", "text").alias(
        "ticket"
    )
    sampled = salted_join(
        documents.select(source_key, document_hash, F.struct("*").alias("row")),
        rates.filter("rate > 0").select(source_key, "rate"),
        ["source_key"],
    ).withColumn("copies", poisson_quantile(F.col("rate"), unit_hash(F.col("ticket"))))
    if rates.filter(F.col("rate") > COPIES_PER_TASK).isEmpty():
        copy_numbers = F.when(F.col("copies") > 0, F.sequence(F.lit(1), "copies"))
        replicated = sampled.withColumn("copy", F.explode(copy_numbers))
    else:
        replicated = explode_range(sampled, "copies", "copy")
    # The keys are uniform, so equal-width range partitions give a global sort with no sampling pass.
    shuffle_key = F.col("shuffle_key")
    n_partitions = estimate_task_count(documents.sparkSession)
    return unpack_row(
        replicated.select(
            "row",
            "copy",
            unit_hash(F.col("ticket"), F.col("copy")).alias("shuffle_key"),
        )
        .repartitionById(n_partitions, (shuffle_key * n_partitions).cast("int"))
        .sortWithinPartitions(shuffle_key)
    )


def poisson_quantile(mean: Column, level: Column) -> Column:
    """Return the smallest count at which the Poisson CDF reaches ``level``."""
    half_width = TAIL_DEVIATIONS * (F.sqrt(mean) + 2)
    low = F.when(mean > SUMMED_FROM_ZERO, F.floor(mean - half_width)).otherwise(0)
    # Approximate the factorial with Stirling's series.
    log_term = (
        low * (F.log(mean / low) + 1) - F.log(2 * math.pi * low) / 2 - 1 / (12 * low)
    )
    initial_pmf = F.exp(F.when(low > 0, log_term).otherwise(0.0) - mean)

    def make_state(count: Column, pmf: Column, cdf: Column) -> Column:
        return F.struct(count.alias("count"), pmf.alias("chance"), cdf.alias("total"))

    def accumulate(acc: Column, count: Column) -> Column:
        pmf = acc["chance"] * mean / count
        next_state = make_state(count, pmf, acc["total"] + pmf)
        return F.when(acc["total"] < level, next_state).otherwise(acc)

    counts = F.sequence(low + 1, F.ceil(mean + half_width))
    return F.aggregate(counts, make_state(low, initial_pmf, initial_pmf), accumulate)[
        "count"
    ]


def _weight(config: MixtureConfig) -> Column:
    if config.weights is None:
        return F.pow("size", 1 / config.temperature)
    weight_cases = [
        F.when(F.col("source").eqNullSafe(source), float(weight))
        for source, weight in config.weights.items()
    ]
    return F.coalesce(*weight_cases, F.lit(0.0))
