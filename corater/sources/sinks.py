"""Output writers. None of them overwrite: writing to an existing path fails."""

from collections.abc import Iterable
from datetime import UTC, datetime
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corater.functions.text import concat_delimited
from corater.sources import files

TAB_COLUMNS = ("user_id", "item_id", "rating", "ts")
RESULT_FORMATS = ("parquet", "json", "csv")

# Compression codec for tables with many times more rows than their source ratings.
COMPACT_CODEC = "zstd"


class BadInputError(ValueError):
    """Raised in strict mode when the input contains a malformed line."""


def write_table(
    rows: DataFrame, path: str, compression: str | None = None
) -> DataFrame:
    """Write ``rows`` as Parquet and read them back, so downstream steps avoid recomputation."""
    rows.write.parquet(path, compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_results(rows: DataFrame, path: str, file_format: str = "parquet") -> None:
    """Write a result as Parquet, JSON Lines, or CSV (with a header and nested values as JSON)."""
    if file_format != "csv":
        rows.write.format(file_format).save(path)
        return
    json_columns = {
        name: F.to_json(name) for name, dtype in rows.dtypes if "<" in dtype
    }
    rows.withColumns(json_columns).write.csv(
        path,
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def write_lines(
    rows: DataFrame, line: Column, path: str, **partitions: Iterable[str]
) -> None:
    """Write one UTF-8 line per row, partitioned by the columns in ``partitions``.

    Every combination of the listed values gets a partition directory, with an empty file if it
    has no rows.
    """
    rows.select(*partitions, line.alias("line")).write.partitionBy(*partitions).text(
        path
    )
    for values in product(*partitions.values()):
        partition_dir = "/".join([path, *map("{}={}".format, partitions, values)])
        if not files.exists(rows.sparkSession, partition_dir):
            files.touch(rows.sparkSession, f"{partition_dir}/part-00000.txt")


def write_tab_ratings(
    ratings: DataFrame, path: str, **partitions: Iterable[str]
) -> None:
    """Write user, item, rating and epoch seconds as tab-separated text without a header."""
    write_lines(ratings, concat_delimited("\t", *TAB_COLUMNS), path, **partitions)


def new_quarantine_path(output_dir: str) -> str:
    """Return a timestamped path for rejected input, so reruns can share an output directory."""
    return f"{output_dir}/rejected_input/{datetime.now(UTC):%Y%m%dT%H%M%S%f}.parquet"


def quarantine(
    parsed_df: DataFrame, path: str | None, strict: bool = False
) -> DataFrame:
    """Return the rows with a null ``fault`` and write the rejected rows to ``path``, if given.

    With ``strict``, nothing is written and any invalid row raises ``BadInputError``.
    """
    rejected_df = parsed_df.filter(F.col("fault").isNotNull())
    if strict:
        if (example := rejected_df.first()) is not None:
            raise BadInputError(f"The input has bad lines, such as {example.asDict()}")
    elif path is not None:
        rejected_df.write.parquet(path)
    return parsed_df.filter(F.col("fault").isNull()).drop("fault")
