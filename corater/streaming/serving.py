"""Incrementally update similarities, recommendations and prediction error as ratings arrive."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corater.functions.dates import date_of_instant
from corater.operators.incremental import ITEM_PAIR, CellStore, SimilarityStore
from corater.operators.matrix import merge_cells
from corater.operators.recommender import Recommender
from corater.plans.recommending import PAGE, train_and_store_log_model
from corater.sources.dataset import Dataset
from corater.sources.readers import read_log_ratings
from corater.sources.sinks import new_quarantine_path
from corater.sources.tables import KeyedTable
from corater.streaming.runner import TriggerConfig, run_stream, read_event_stream
from corater.workspace import new_temp_path, pin, new_materialization_path

_LIST_SCHEMA = "user_id bigint, rank int, item_id bigint, score double"
_ERROR_SCHEMA = "received_on date, n_events bigint, n_matched bigint, total_error double, mae double"


def stream_item_similarity_job(
    spark: SparkSession, feed: str, output: str, pace: TriggerConfig = TriggerConfig()
) -> DataFrame:
    """Maintain the cosine similarity of co-rated item pairs, upserting only the changed pairs."""
    store = SimilarityStore(spark, output)
    run_stream(read_event_stream(spark, feed, pace), store.add, output, pace)
    return store.pairs.read().select(*ITEM_PAIR, "similarity", "co_count")


def stream_recommendations_job(
    spark: SparkSession,
    model: str,
    log: str,
    feed: str,
    output: str,
    n: int = PAGE,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Refresh a user's top ``n`` unseen items from a saved item model when they rate an item."""
    recommender, log_cells_table = _load_serving_state(spark, model, log, output)
    feed_cell_store = CellStore(spark, f"{output}/cells")
    recommendations_table = KeyedTable(
        spark, f"{output}/recommendations", _LIST_SCHEMA, ["user_id"]
    )

    def process_batch(batch_id: int, events_df: DataFrame) -> None:
        new_cells_df, prior_cells_df = feed_cell_store.add(batch_id, events_df)
        users_df = new_cells_df.select("user_id").distinct()
        log_cells_df = log_cells_table.lookup(users_df, 1)
        cells_df = pin(
            merge_cells(
                new_cells_df.unionByName(prior_cells_df).unionByName(log_cells_df)
            )
        )
        recommendations_df = replace(recommender, cells=cells_df).recommend(
            n, exclude_seen=True
        )
        recommendations_table.upsert(batch_id, recommendations_df, cleared=users_df)

    run_stream(read_event_stream(spark, feed, pace), process_batch, output, pace)
    return recommendations_table.read()


def stream_prediction_error_job(
    spark: SparkSession,
    model: str,
    log: str,
    feed: str,
    output: str,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Evaluate an item model against incoming ratings and maintain daily MAE and coverage."""
    recommender, log_cells_table = _load_serving_state(spark, model, log, output)
    daily_errors_table = KeyedTable(
        spark, f"{output}/errors", _ERROR_SCHEMA, ["received_on"]
    )

    def process_batch(batch_id: int, events_df: DataFrame) -> None:
        cells_df = pin(
            log_cells_table.lookup(events_df.select("user_id").distinct(), 1)
        )
        predictions_df = replace(recommender, cells=cells_df).predict(events_df)
        metrics_df = predictions_df.select(
            date_of_instant(F.col("received_at")).alias("received_on"),
            F.lit(1).alias("n_events"),
            F.col("score").isNotNull().cast("int").alias("n_matched"),
            F.abs(F.col("score") - F.col("rating")).alias("total_error"),
        )
        totals_df = (
            metrics_df.unionByName(daily_errors_table.read_before(batch_id).drop("mae"))
            .groupBy("received_on")
            .agg(*[F.sum(name).alias(name) for name in metrics_df.columns[1:]])
        )
        daily_errors_table.upsert(
            batch_id,
            totals_df.withColumn("mae", F.try_divide("total_error", "n_matched")),
        )

    run_stream(read_event_stream(spark, feed, pace), process_batch, output, pace)
    return daily_errors_table.read().drop("total_error")


def stream_item_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream a dataset's feed from an empty state and return the item similarities."""
    feed = Dataset(spark, data_dir).path("rating_feed")
    return stream_item_similarity_job(
        spark, feed, new_temp_path(spark, "live-similarity")
    )


def stream_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest top 10 for each user in a dataset's feed, from a model of its log."""
    return stream_recommendations_job(
        spark, *_prepare_serving_paths(spark, data_dir, "live-lists")
    )


def stream_prediction_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the error per arrival date on a dataset's feed for a model trained on its log."""
    return stream_prediction_error_job(
        spark, *_prepare_serving_paths(spark, data_dir, "live-error")
    )


def _load_serving_state(
    spark: SparkSession, model: str, log: str, output: str
) -> tuple[Recommender, KeyedTable]:
    """Load the item model with pre-grouped neighbor lists, and the log's cells keyed by user."""
    store = CellStore(spark, new_materialization_path(spark))
    cells_df, _ = store.add(
        0, read_log_ratings(spark, log, new_quarantine_path(output))
    )
    return Recommender.load(model, cells_df).with_stored_lists(), store.table


def _prepare_serving_paths(
    spark: SparkSession, data_dir: str, label: str
) -> tuple[str, str, str, str]:
    dataset = Dataset(spark, data_dir)
    log = dataset.path("rating_log")
    feed = dataset.path("rating_feed")
    return train_and_store_log_model(dataset), log, feed, new_temp_path(spark, label)
