"""Read raw files into typed DataFrames.

Invalid lines are written to ``quarantine_path`` with their rejection reason, or dropped if no
path is given. With ``strict``, any invalid line fails the job instead.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corater.functions.ratings import is_valid_rating
from corater.sources import formats
from corater.sources.dataset import read_table
from corater.sources.lines import is_parquet, read_lines, read_numbered_lines
from corater.sources.sinks import TAB_COLUMNS, quarantine

RATING_COLUMNS = ("user_id", "item_id", "rating")
DEFAULT_DIMENSION = 8


def read_rating_files(
    spark: SparkSession,
    paths: Sequence[str],
    quarantine_path: str | None = None,
    strict: bool = False,
    numbered: bool = False,
) -> DataFrame:
    """Read ``user_id``, ``item_id`` and ``rating`` from unquoted, pipe-delimited lines.

    With ``numbered``, ``line_no`` is included as the first column.
    """
    lines = read_numbered_lines(spark, paths) if numbered else read_lines(spark, paths)
    ratings = quarantine(formats.parse_ratings(lines), quarantine_path, strict)
    return ratings.drop("file_name", "line", "n_fields")


def read_heldout_files(
    spark: SparkSession,
    paths: Sequence[str],
    quarantine_path: str | None = None,
    strict: bool = False,
    numbered: bool = False,
) -> DataFrame:
    """Like ``read_rating_files``, but for lines with CSV quoting."""
    lines = read_numbered_lines(spark, paths) if numbered else read_lines(spark, paths)
    ratings = quarantine(formats.parse_quoted_ratings(lines), quarantine_path, strict)
    return ratings.drop("file_name", "line")


def read_tab_files(
    spark: SparkSession,
    paths: Sequence[str],
    quarantine_path: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Read ``file_name``, ``user_id``, ``item_id``, ``rating`` and ``ts`` from TSV files."""
    parsed = formats.parse_tab_ratings(read_lines(spark, paths))
    return quarantine(parsed, quarantine_path, strict).select("file_name", *TAB_COLUMNS)


def read_log(
    spark: SparkSession, path: str, quarantine_path: str | None = None
) -> DataFrame:
    """Read a rating log with ``line_no``: all rows of a Parquet table, or parseable text lines."""
    if is_parquet(spark, path):
        return read_table(spark, "rating_log", path)
    parsed = formats.parse_log_rows(read_numbered_lines(spark, [path]))
    return quarantine(parsed, quarantine_path).select("line_no", *TAB_COLUMNS)


def read_unfiltered_log(
    spark: SparkSession, path: str, malformed_path: str | None = None
) -> DataFrame:
    """Like ``read_log``, but keep a row for every line, for jobs that skip validation.

    Unparseable fields become null, and their lines are also written to ``malformed_path``.
    """
    if is_parquet(spark, path):
        return read_table(spark, "rating_log", path)
    parsed = formats.parse_log_rows(read_numbered_lines(spark, [path]))
    quarantine(parsed, malformed_path)
    return parsed.select("line_no", *TAB_COLUMNS)


def read_log_ratings(
    spark: SparkSession, path: str, quarantine_path: str, numbered: bool = False
) -> DataFrame:
    """Read a log's valid ratings and quarantine the rest.

    With ``numbered``, ``line_no`` and ``ts`` are also included.
    """
    if is_parquet(spark, path):
        rows = read_table(spark, "rating_log", path).withColumn("fault", F.lit(None))
    else:
        lines = (
            read_numbered_lines(spark, [path])
            if numbered
            else read_lines(spark, [path])
        )
        rows = formats.parse_log_rows(lines)
    error = F.coalesce("fault", F.when(~is_valid_rating(), "unusable"))
    valid_rows = quarantine(rows.withColumn("fault", error), quarantine_path)
    return (
        valid_rows.select("line_no", *TAB_COLUMNS)
        if numbered
        else valid_rows.select(*RATING_COLUMNS)
    )


def read_point_files(
    spark: SparkSession,
    paths: Sequence[str],
    dimension: int = DEFAULT_DIMENSION,
    quarantine_path: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Read ``line_no`` and ``vector`` from lines of space-separated numbers."""
    parsed = formats.parse_points(read_numbered_lines(spark, paths), dimension)
    return quarantine(parsed, quarantine_path, strict).select("line_no", "vector")
