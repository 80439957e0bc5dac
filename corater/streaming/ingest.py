"""Ingest incoming files and an at-least-once feed into validated, append-only tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corater.functions.ratings import is_valid_rating
from corater.sources.dataset import SCHEMAS, Dataset
from corater.sources.formats import parse_tab_ratings
from corater.sources.tables import AppendTable
from corater.streaming.runner import (
    TriggerConfig,
    deduplicate_events,
    run_stream,
    read_feed_stream,
    read_line_stream,
)
from corater.workspace import new_temp_path

_RATING_SCHEMA = (
    "file_name string, user_id bigint, item_id bigint, rating double, ts bigint"
)
_REJECTED_SCHEMA = "file_name string, line string, fault string"


def stream_ingest_ratings_job(
    spark: SparkSession,
    inbox: str,
    output: str,
    in_parts: bool = False,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Append incoming tab-separated ratings to a table and return per-file load statistics."""
    ratings_table = AppendTable(spark, f"{output}/ratings", _RATING_SCHEMA)
    rejected_table = AppendTable(spark, f"{output}/rejected", _REJECTED_SCHEMA)

    def process_batch(batch_id: int, batch_df: DataFrame) -> None:
        rejected_table.append(batch_id, batch_df.filter(F.col("fault").isNotNull()))
        ratings_table.append(batch_id, batch_df.filter(F.col("fault").isNull()))

    run_stream(
        parse_tab_ratings(read_line_stream(spark, inbox, pace, in_parts)),
        process_batch,
        output,
        pace,
    )
    all_records_df = ratings_table.read().unionByName(
        rejected_table.read(), allowMissingColumns=True
    )
    return all_records_df.groupBy("file_name").agg(
        F.count("rating").alias("n_loaded"),
        F.count("fault").alias("n_rejected"),
        F.sum("rating").alias("rating_sum"),
        F.max("ts").alias("max_ts"),
    )


def stream_deduplicate_feed_job(
    spark: SparkSession, feed: str, output: str, pace: TriggerConfig = TriggerConfig()
) -> DataFrame:
    """Deduplicate feed events, append the valid ones to a table and quarantine the rest."""
    events_table = AppendTable(spark, f"{output}/events", SCHEMAS["rating_feed"])
    rejected_table = AppendTable(spark, f"{output}/rejected", SCHEMAS["rating_feed"])

    def process_batch(batch_id: int, batch_df: DataFrame) -> None:
        rejected_table.append(batch_id, batch_df.filter(~is_valid_rating()))
        events_table.append(batch_id, batch_df.filter(is_valid_rating()))

    run_stream(
        deduplicate_events(read_feed_stream(spark, feed, pace)),
        process_batch,
        output,
        pace,
    )
    return events_table.read().drop("received_at")


def stream_deduplicate_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream a dataset's feed and return its valid, deduplicated events."""
    feed = Dataset(spark, data_dir).path("rating_feed")
    return stream_deduplicate_feed_job(spark, feed, new_temp_path(spark, "events"))
