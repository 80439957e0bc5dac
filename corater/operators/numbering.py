"""Consecutive row numbers without moving a table, or a large group, into a single partition.

Rows are range-partitioned, sorted and materialized with their position in the partition. A row's
number is that position plus the number of rows in earlier partitions.
"""

from collections.abc import Callable, Iterable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corater.operators.skew import salted_join
from corater.sources.literals import create_literal_table
from corater.workspace import pin


def add_global_row_number(
    df: DataFrame, order_by: Sequence[str | Column], output_column: str
) -> tuple[DataFrame, int]:
    """Number all rows from 1 by ``order_by``. Return the numbered rows and the row count."""
    partitioned = _range_partition_rows(df, order_by)
    partition_stats = sorted(_summarize_partition_groups(partitioned, []).collect())
    cumulative_counts = [0, *accumulate(stats["_size"] for stats in partition_stats)]
    offsets = create_literal_table(
        df.sparkSession,
        [
            (stats["_range"], n_preceding - stats["_first"])
            for stats, n_preceding in zip(partition_stats, cumulative_counts)
        ],
        "_range int, _shift bigint",
    )
    # Safe to broadcast: there is one offset per partition, regardless of the table's size.
    numbered = partitioned.join(F.broadcast(offsets), "_range")
    return (
        numbered.select(*df.columns, _row_number_expr().alias(output_column)),
        cumulative_counts[-1],
    )


def add_group_row_number(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str | Column],
    output_column: str,
) -> DataFrame:
    """Number each group's rows from 1 by ``order_by``. Null is treated as a regular group key."""
    partitioned = _range_partition_rows(df, [*group_by, *order_by]).withColumn(
        "_group", F.struct(*group_by)
    )
    running_count = F.sum("_size").over(Window.partitionBy("_group").orderBy("_range"))
    offsets = _summarize_partition_groups(partitioned, ["_group"]).select(
        "_range",
        "_group",
        (running_count - F.col("_size") - F.col("_first")).alias("_shift"),
    )
    numbered = salted_join(partitioned, offsets, ["_range", "_group"])
    return numbered.select(*df.columns, _row_number_expr().alias(output_column))


def add_preceding_sum(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str | Column],
    value_column: str,
    output_column: str,
) -> DataFrame:
    """Add the sum of ``value_column`` over the group's preceding rows, ordered by ``order_by``."""
    partitioned = _range_partition_rows(df, [*group_by, *order_by]).withColumn(
        "_group", F.struct(*group_by)
    )
    key = ["_range", "_group"]
    subtotals = partitioned.groupBy(*key).agg(F.sum(value_column).alias(value_column))
    offsets = subtotals.select(
        *key,
        preceding_sum_over_window(value_column, ["_group"], "_range").alias("_shift")
    )
    preceding_sum = F.col("_shift") + preceding_sum_over_window(
        value_column, key, "_slot"
    )
    return partitioned.join(offsets, key).select(
        *df.columns, preceding_sum.alias(output_column)
    )


def preceding_sum_over_window(
    value_column: str, group_by: Sequence[str], order_by: str
) -> Column:
    """Return the sum of ``value_column`` over the group's preceding rows as a window expression.

    Each group must fit in one task and have no ties in ``order_by``.
    """
    return F.sum(value_column).over(
        Window.partitionBy(*group_by).orderBy(order_by)
    ) - F.col(value_column)


def get_values_at_positions(
    df: DataFrame, column: str, get_positions: Callable[[int], Iterable[int]]
) -> list:
    """Return the exact values at a few 1-based positions of the sorted column, in the requested order.

    ``get_positions`` is called with the row count. Out-of-range positions are skipped.
    """
    numbered, n_rows = add_global_row_number(df.select(column), [column], "_position")
    valid_positions = [
        position for position in get_positions(n_rows) if 1 <= position <= n_rows
    ]
    matches = numbered.filter(F.col("_position").isin(valid_positions)).select(
        "_position", column
    )
    values_by_position = dict(matches.collect())
    return [values_by_position[position] for position in valid_positions]


def _range_partition_rows(df: DataFrame, order_by: Sequence[str | Column]) -> DataFrame:
    position_columns = {
        "_range": F.spark_partition_id(),
        "_slot": F.monotonically_increasing_id(),
    }
    return pin(df.orderBy(*order_by).withColumns(position_columns))


def _summarize_partition_groups(
    partitioned: DataFrame, group_by: Sequence[str]
) -> DataFrame:
    return partitioned.groupBy("_range", *group_by).agg(
        F.min("_slot").alias("_first"), F.count("*").alias("_size")
    )


def _row_number_expr() -> Column:
    return F.col("_slot") + F.col("_shift") + 1
