"""Deterministic downsampling of long rating histories.

Rows are ordered by a seeded hash of their values, so a sample does not depend on input order or
partitioning, and a retried task selects the same rows as the failed attempt.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corater.operators.matrix import CELL_KEY_COLUMNS, Axis, count_ratings
from corater.operators.numbering import preceding_sum_over_window, add_preceding_sum
from corater.operators.ranking import top_k_per_group
from corater.operators.skew import explode_range, salted_join
from corater.workspace import pin

MAX_INTERACTIONS = 500
SEED = 42

# Maximum number of distinct rating values of one user-item pair to number in a single task.
VALUES_PER_TASK = 4_096


def sample_per_group(
    df: DataFrame, group_column: str, id_column: str, max_rows: int, seed: int = SEED
) -> DataFrame:
    """Return a uniform sample of at most ``max_rows`` rows per group, numbered in ``draw``.

    ``id_column`` must be unique. Sampling an earlier sample plus new rows gives the same result
    as sampling all rows at once.
    """
    return top_k_per_group(
        df,
        [group_column],
        [F.xxhash64(F.lit(seed), id_column), id_column],
        max_rows,
        "draw",
    )


def cap_interactions(
    ratings: DataFrame,
    axis: Axis,
    id_column: str,
    max_interactions: int = MAX_INTERACTIONS,
    seed: int = SEED,
) -> DataFrame:
    """Downsample each history to ``max_interactions`` rows; ``n_ratings`` is its original length."""
    sample = sample_per_group(ratings, axis.column, id_column, max_interactions, seed)
    return sample.join(count_ratings(ratings, axis), axis.column)


def cap_rating_counts(
    rating_counts: DataFrame,
    axis: Axis,
    max_interactions: int = MAX_INTERACTIONS,
    seed: int = SEED,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Downsample a materialized ``count_by_rating_value`` result, whose ratings have no row ids.

    The ratings of a user-item pair are numbered from 1 in ascending order, and each history keeps
    those with the smallest MD5 of ``seed|user|item|number``. Histories within the cap pass
    through unhashed. The numbering runs over one row per distinct value; on a continuous scale it
    is distributed across tasks, as is the hashing of a heavily repeated value.
    """
    history_key = [axis.column, *scope]
    lengths = rating_counts.groupBy(*history_key).agg(F.sum("times").alias("length"))
    over_cap_keys = pin(
        lengths.filter(F.col("length") > max_interactions).drop("length")
    )
    within_cap, over_cap = (
        salted_join(rating_counts, over_cap_keys, history_key, how)
        for how in ("left_anti", "left_semi")
    )
    pair_key = [*CELL_KEY_COLUMNS, *scope]
    if (
        rating_counts.agg(F.approx_count_distinct("rating")).first()[0]
        <= VALUES_PER_TASK
    ):
        over_cap = over_cap.withColumn(
            "lower", preceding_sum_over_window("times", pair_key, "rating")
        )
    else:
        over_cap = add_preceding_sum(over_cap, pair_key, ["rating"], "times", "lower")
    ratings = explode_range(over_cap, "times", "copy")
    hash_inputs = [
        F.lit(seed),
        *map(F.col, CELL_KEY_COLUMNS),
        F.col("lower") + F.col("copy"),
    ]
    sample_hash = F.md5(
        F.concat_ws("|", *[column.cast("string") for column in hash_inputs])
    )
    sampled = top_k_per_group(
        ratings.withColumn("ticket", sample_hash),
        history_key,
        ["ticket"],
        max_interactions,
    )
    return within_cap.unionByName(
        sampled.withColumn("times", F.lit(1)).select(*rating_counts.columns)
    )
