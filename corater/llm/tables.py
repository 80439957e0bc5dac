"""Helpers for joining results to corpus rows and limiting disk usage in multi-step operators."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corater.operators.skew import Stripes, get_deterministic_columns, salted_join
from corater.sources.sinks import write_table
from corater.workspace import (
    new_materialization_path,
    prompt_shuffle_cleanup,
    short_lived_pins,
)

# Row limit for broadcasting a narrow numeric table (about 50 MB) to avoid shuffling the texts.
BROADCAST_ROWS = 1_000_000


def join_lookup_table(
    rows: DataFrame, key: Column, table: DataFrame, how: str
) -> DataFrame:
    """Join wide ``rows`` with a materialized numeric lookup ``table`` that has one row per ``key``.

    The table is counted and, if small enough, broadcast. Otherwise the rows are shuffled, with
    hot keys salted. The table's other columns are added, replacing any with the same names.
    """
    # The row struct may contain a double, which must not determine the salt; hash its other fields.
    row_hash = F.xxhash64(
        key, *[rows[f"`{name}`"] for name in get_deterministic_columns(rows)]
    )
    keyed_df = rows.select(
        key.alias("key"), row_hash.alias("identity"), F.struct("*").alias("row")
    )
    return unpack_row(
        join_counted(keyed_df, table, ["key"], how).drop("key", "identity")
    )


def join_counted(
    rows: DataFrame,
    table: DataFrame,
    key: Sequence[str],
    how: str = "inner",
    stripes: Stripes | None = None,
) -> DataFrame:
    """Join a materialized numeric ``table``: broadcast up to ``BROADCAST_ROWS``, else salted."""
    if table.count() <= BROADCAST_ROWS:
        return rows.join(F.broadcast(table), list(key), how)
    return salted_join(rows, table, key, how, stripes)


def unpack_row(df: DataFrame) -> DataFrame:
    """Flatten the ``row`` struct and append the other columns, which override same-named fields."""
    added_cols = df.drop("row").columns
    fields = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in added_cols
    ]
    return df.select(*[F.col("row")[name].alias(name) for name in fields], *added_cols)


def with_struct_fields(rows: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing any with the same names."""
    temp_col = "_" * (max(map(len, rows.columns)) + 1)
    rows = rows.withColumn(temp_col, struct)
    fields = rows.schema[temp_col].dataType.names
    return rows.withColumns({field: F.col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def materialize_result(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` and delete its intermediate tables.

    Each step ends in a materialized table, so its shuffle files are removed as soon as it finishes.
    """
    path = new_materialization_path(spark)
    with prompt_shuffle_cleanup(spark), short_lived_pins(spark):
        return write_table(compute(), path)
