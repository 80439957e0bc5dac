"""Access to a dataset: a directory of named Parquet tables with fixed schemas."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from corater.functions.ratings import is_valid_rating

SCHEMAS = {
    "rating_log": "line_no bigint, user_id bigint, item_id bigint, rating double, ts bigint",
    "rating_feed": (
        "event_id bigint, user_id bigint, item_id bigint, rating double, ts bigint,"
        " received_at timestamp"
    ),
    "raters": "user_id bigint, age int, gender string, occupation string, zip string",
    "films": "item_id bigint, title string, release_date date, genre_flags array<int>",
    "genres": "genre string, flag_no bigint",
    "occupations": "occupation string",
    "orders": "o_orderkey bigint, o_custkey bigint",
    "lineitem": "l_orderkey bigint, l_partkey bigint, l_quantity double",
}


def read_table(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Read the Parquet data at ``path`` using the schema of table ``name``."""
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def read_events(spark: SparkSession, path: str) -> DataFrame:
    """Read the valid events of a rating feed, deduplicated by ``event_id``."""
    return (
        read_table(spark, "rating_feed", path)
        .filter(is_valid_rating())
        .dropDuplicates(["event_id"])
    )


@dataclass(frozen=True)
class Dataset:
    """A collection of tables, each stored at ``<folder>/<name>.parquet``."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the path of a table."""
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        """Read a table without validating its rows."""
        return read_table(self.spark, name, self.path(name))

    def ratings(self) -> DataFrame:
        """Read the valid rows of the rating log."""
        return self.table("rating_log").filter(is_valid_rating())

    def events(self) -> DataFrame:
        """Read the valid, deduplicated events of the rating feed."""
        return read_events(self.spark, self.path("rating_feed"))
