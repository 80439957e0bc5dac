"""Top-k selection per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corater.operators.skew import get_deterministic_columns, estimate_task_count

_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"


def top_k_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str | Column],
    limit: int,
    rank_column: str = "rank",
) -> DataFrame:
    """Return each group's first ``limit`` rows by ``order_by``, ranked from 1 in ``rank_column``.

    Spark applies the group limit in each task before the shuffle, so a skewed group never lands
    in a single partition in full. This optimization only applies up to a configured threshold;
    larger limits use a salted first pass instead. ``order_by`` should break all ties.
    """
    if limit < 1:
        raise ValueError(f"The limit must be at least 1, not {limit}")
    spark = df.sparkSession
    if limit > int(spark.conf.get(_GROUP_LIMIT_SETTING)):
        salt = F.pmod(
            F.xxhash64(*get_deterministic_columns(df)),
            F.lit(estimate_task_count(spark)),
        )
        df = _rank_and_limit(df, [*group_by, salt], order_by, limit, rank_column)
    return _rank_and_limit(df, group_by, order_by, limit, rank_column)


def collect_ranked_lists(
    ranked: DataFrame, group_by: Sequence[str], value: Column, output_column: str
) -> DataFrame:
    """Collect a top-k result into one array of values per group, ordered by ``rank``."""
    entries = F.sort_array(F.collect_list(F.struct("rank", value.alias("value"))))
    return ranked.groupBy(*group_by).agg(entries["value"].alias(output_column))


def _rank_and_limit(
    df: DataFrame,
    group_by: Sequence[str | Column],
    order_by: Sequence[str | Column],
    limit: int,
    rank_column: str,
) -> DataFrame:
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn(rank_column, row_number).filter(F.col(rank_column) <= limit)
