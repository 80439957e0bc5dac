"""Streaming feed aggregations: daily top items and a sample of each user's history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corater.functions.dates import date_of_seconds
from corater.functions.ratings import is_valid_rating
from corater.operators.ranking import top_k_per_group
from corater.operators.sampling import MAX_INTERACTIONS, SEED, sample_per_group
from corater.sources.dataset import Dataset
from corater.sources.tables import KeyedTable
from corater.streaming.runner import (
    TriggerConfig,
    deduplicate_events,
    deduplicate_stream,
    run_stream,
    read_event_stream,
    read_feed_stream,
)
from corater.workspace import new_temp_path

CHART_SIZE = 10

_CHART_SCHEMA = "rated_on date, rank int, item_id bigint, n_users bigint, n_ratings bigint, mean_rating double"
_SAMPLE_SCHEMA = "user_id bigint, draw int, event_id bigint, item_id bigint, rating double, n_ratings bigint"
_DAY_AND_ITEM = ["rated_on", "item_id"]


def stream_popular_items_job(
    spark: SparkSession,
    feed: str,
    output: str,
    n: int = CHART_SIZE,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain the daily top ``n`` items by distinct users; late events update their event date.

    An item's user count never decreases, so a day's new top ``n`` is a subset of its previous top
    ``n`` and the items updated by the batch. No day ever needs a full recomputation.
    """
    top_items_table = KeyedTable(spark, f"{output}/charts", _CHART_SCHEMA, ["rated_on"])

    def process_batch(batch_id: int, updates_df: DataFrame) -> None:
        existing_df = top_items_table.lookup(
            updates_df.select("rated_on").distinct(), batch_id
        ).drop("rank")
        candidates_df = updates_df.unionByName(
            existing_df.join(updates_df, _DAY_AND_ITEM, "left_anti")
        )
        order_by = [F.desc("n_users"), "item_id"]
        top_items_table.upsert(
            batch_id, top_k_per_group(candidates_df, ["rated_on"], order_by, n)
        )

    run_stream(
        aggregate_daily_item_totals(read_feed_stream(spark, feed, pace)),
        process_batch,
        output,
        pace,
        "update",
    )
    return top_items_table.read()


def aggregate_daily_item_totals(feed: DataFrame) -> DataFrame:
    """Compute running ``n_users``, ``n_ratings`` and ``mean_rating`` per UTC rating date and item.

    Structured Streaming does not support distinct aggregations, so users are deduplicated per
    date and item in a separate branch before they are counted.
    """
    events_df = feed.filter(is_valid_rating()).withColumn(
        "rated_on", date_of_seconds(F.col("ts"))
    )
    events_df = events_df.filter(F.col("rated_on").isNotNull())
    ratings_df = deduplicate_events(events_df).select(*_DAY_AND_ITEM, "rating")
    users_df = deduplicate_stream(
        events_df.select(*_DAY_AND_ITEM, "user_id"), [*_DAY_AND_ITEM, "user_id"]
    )
    return (
        ratings_df.unionByName(users_df, allowMissingColumns=True)
        .groupBy(*_DAY_AND_ITEM)
        .agg(
            F.count("user_id").alias("n_users"),
            F.count("rating").alias("n_ratings"),
            F.avg("rating").alias("mean_rating"),
        )
    )


def stream_capped_histories_job(
    spark: SparkSession,
    feed: str,
    output: str,
    size: int = MAX_INTERACTIONS,
    seed: int = SEED,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain a uniform sample of each user's events, independent of arrival order.

    Each batch resamples from the union of a user's stored sample and their new events, which is
    equivalent to sampling from their full history.
    """
    samples_table = KeyedTable(spark, f"{output}/samples", _SAMPLE_SCHEMA, ["user_id"])

    def process_batch(batch_id: int, events_df: DataFrame) -> None:
        batch_counts_df = events_df.groupBy("user_id").agg(
            F.count("*").alias("n_ratings")
        )
        existing_df = samples_table.lookup(batch_counts_df, batch_id)
        partial_counts_df = batch_counts_df.union(
            existing_df.filter(F.col("draw") == 1).select(*batch_counts_df.columns)
        )
        total_counts_df = partial_counts_df.groupBy("user_id").agg(
            F.sum("n_ratings").alias("n_ratings")
        )
        columns = ["user_id", "event_id", "item_id", "rating"]
        candidates_df = events_df.select(*columns).union(existing_df.select(*columns))
        sampled_df = sample_per_group(candidates_df, "user_id", "event_id", size, seed)
        samples_table.upsert(batch_id, sampled_df.join(total_counts_df, "user_id"))

    run_stream(read_event_stream(spark, feed, pace), process_batch, output, pace)
    return samples_table.read()


def stream_popular_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream a dataset's feed and return each day's top 10 items by distinct users."""
    feed = Dataset(spark, data_dir).path("rating_feed")
    return stream_popular_items_job(spark, feed, new_temp_path(spark, "charts"))


def stream_capped_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream a dataset's feed and return a sample of at most 500 events per user."""
    feed = Dataset(spark, data_dir).path("rating_feed")
    return stream_capped_histories_job(spark, feed, new_temp_path(spark, "samples"))
