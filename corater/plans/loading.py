"""Parse raw text files into typed tables and quarantine malformed lines."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corater.sources import readers
from corater.sources.dataset import Dataset
from corater.sources.formats import parse_ratings
from corater.sources.lines import read_numbered_lines
from corater.sources.sinks import write_table
from corater.workspace import new_temp_path


def load_ratings_job(
    spark: SparkSession, inputs: Sequence[str], output: str, strict: bool = False
) -> DataFrame:
    """Load unquoted user|item|rating files into a table."""
    ratings = readers.read_rating_files(
        spark, inputs, f"{output}/rejected.parquet", strict
    )
    return write_table(ratings, f"{output}/ratings.parquet")


def load_heldout_ratings_job(
    spark: SparkSession, inputs: Sequence[str], output: str, strict: bool = False
) -> DataFrame:
    """Load user|item|rating files with CSV quoting into a table."""
    ratings = readers.read_heldout_files(
        spark, inputs, f"{output}/rejected.parquet", strict
    )
    return write_table(ratings, f"{output}/ratings.parquet")


def load_timestamped_ratings_job(
    spark: SparkSession, inputs: Sequence[str], output: str, strict: bool = False
) -> DataFrame:
    """Load tab-separated rating files into one table with each row's source file and timestamp."""
    ratings = readers.read_tab_files(
        spark, inputs, f"{output}/rejected.parquet", strict
    )
    timestamped = ratings.withColumn("rated_at", F.timestamp_seconds("ts")).drop("ts")
    return write_table(timestamped, f"{output}/ratings.parquet")


def load_points_job(
    spark: SparkSession,
    inputs: Sequence[str],
    output: str,
    dimension: int = readers.DEFAULT_DIMENSION,
    strict: bool = False,
) -> DataFrame:
    """Load space-separated vectors into a table with one array per point."""
    rejected_path = f"{output}/rejected.parquet"
    points = readers.read_point_files(spark, inputs, dimension, rejected_path, strict)
    return write_table(points, f"{output}/points.parquet")


def validate_rating_lines_job(
    spark: SparkSession, inputs: Sequence[str], output: str
) -> DataFrame:
    """Write the line number and rejection reason for each invalid user|item|rating line."""
    return write_table(
        find_invalid_rating_lines(spark, inputs), f"{output}/bad_lines.parquet"
    )


def find_invalid_rating_lines(spark: SparkSession, inputs: Sequence[str]) -> DataFrame:
    """Return ``line_no``, ``n_fields`` and ``reason`` for each invalid rating line."""
    parsed = parse_ratings(read_numbered_lines(spark, inputs))
    invalid_lines = parsed.filter(F.col("fault").isNotNull())
    return invalid_lines.select("line_no", "n_fields", F.col("fault").alias("reason"))


def load_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the training lines as typed ratings."""
    input_path = Dataset(spark, data_dir).path("train_lines")
    return load_ratings_job(spark, [input_path], new_temp_path(spark, "ratings"))


def validate_rating_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training lines that would fail in strict mode, so they can be fixed first."""
    return find_invalid_rating_lines(
        spark, [Dataset(spark, data_dir).path("train_lines")]
    )


def load_heldout_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the held-out lines as typed ratings."""
    input_path = Dataset(spark, data_dir).path("test_lines")
    return load_heldout_ratings_job(
        spark, [input_path], new_temp_path(spark, "heldout")
    )


def load_timestamped_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the tab-separated lines as typed ratings with their source file and timestamp."""
    input_path = Dataset(spark, data_dir).path("tab_lines")
    return load_timestamped_ratings_job(
        spark, [input_path], new_temp_path(spark, "timestamped")
    )


def load_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the points and explode them to one row per coordinate (``dim`` is 1-based)."""
    input_path = Dataset(spark, data_dir).path("point_lines")
    points = load_points_job(spark, [input_path], new_temp_path(spark, "points"))
    coordinates = points.select("line_no", F.posexplode("vector").alias("dim", "value"))
    return coordinates.withColumn("dim", F.col("dim") + 1)
