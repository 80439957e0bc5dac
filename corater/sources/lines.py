"""Read raw lines from text files or Parquet archives."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corater.operators.numbering import add_global_row_number
from corater.sources import files

ARCHIVE_SCHEMA = "line_no bigint, file_name string, line string"

# Split on line feeds only; carriage returns are left for each format's parser to handle.
LINE_END = "\n"


def read_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read ``file_name`` and ``line`` from the given files, directories or glob patterns.

    A Parquet input is treated as an archive with one row per line (``ARCHIVE_SCHEMA``).
    """
    dfs = [
        _read_lines_with_position(spark, path).select("file_name", "line")
        for path in paths
    ]
    return reduce(DataFrame.unionByName, dfs)


def read_numbered_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Like ``read_lines``, but add a unique ``line_no`` that increases across all inputs.

    Paths are numbered in the order given, and files within a directory in name order. If the
    only input is an archive, its stored line numbers are preserved.
    """
    if len(paths) == 1 and is_parquet(spark, paths[0]):
        return _read_archive(spark, paths[0])
    dfs = [
        _read_lines_with_position(spark, path).withColumn("input", F.lit(i))
        for i, path in enumerate(paths)
    ]
    sort_cols = ["input", "file", "block", "place"]
    numbered, _ = add_global_row_number(
        reduce(DataFrame.unionByName, dfs), sort_cols, "line_no"
    )
    return numbered.select("line_no", "file_name", "line")


def source_file_name() -> Column:
    """Return the URL-decoded base name of each row's source file."""
    escaped = F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B"))
    return F.url_decode(escaped)


def is_parquet(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is Parquet rather than text, based on its extension or content."""
    return path.rstrip("/").endswith(".parquet") or files.contains_parquet(spark, path)


def _read_archive(spark: SparkSession, path: str) -> DataFrame:
    archive = spark.read.schema(ARCHIVE_SCHEMA).parquet(path)
    return archive.withColumn("file_name", F.substring_index("file_name", "/", -1))


def _read_lines_with_position(spark: SparkSession, path: str) -> DataFrame:
    """Read one input's lines with the sort keys ``file``, ``block`` (offset) and ``place``."""
    if is_parquet(spark, path):
        archive = _read_archive(spark, path).withColumnRenamed("line_no", "place")
        return archive.withColumns(
            {"file": F.lit(""), "block": F.lit(0).cast("bigint")}
        )
    return spark.read.text(path, lineSep=LINE_END).select(
        source_file_name().alias("file_name"),
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"),
    )
