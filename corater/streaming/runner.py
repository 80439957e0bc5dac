"""Read incoming files as a stream and pass each micro-batch to a job's handler."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from corater.functions.ratings import is_valid_rating
from corater.sources import files
from corater.sources.dataset import SCHEMAS
from corater.sources.lines import LINE_END, source_file_name
from corater.workspace import new_materialization_path, short_lived_pins

# State grows with the stream, so keep it off-heap in RocksDB unless the session overrides this.
STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger settings for a streaming query.

    With an ``interval`` such as ``"1 minute"``, the query polls for new files at that interval
    until it is stopped. Without one, it processes all available files and then terminates.
    """

    interval: str | None = None
    files_per_batch: int = 1_000


def read_feed_stream(
    spark: SparkSession, path: str, trigger_config: TriggerConfig
) -> DataFrame:
    """Stream raw feed events, including duplicates, from a Parquet directory or single file."""
    if files.is_file(spark, path):
        # The file source requires a directory or a glob, so wrap the file name in a glob.
        parent_dir, separator, file_name = path.rpartition("/")
        path = f"{parent_dir}{separator}{{{file_name}}}"
    return (
        _create_stream_reader(spark, trigger_config)
        .schema(SCHEMAS["rating_feed"])
        .parquet(path)
    )


def deduplicate_stream(stream_df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Deduplicate a stream on ``key_columns``, assuming rows with equal keys are duplicates.

    There is no watermark because a duplicate may arrive arbitrarily late, so the state retains
    every key. Unlike its batch counterpart, Spark's streaming deduplication shuffles all
    duplicates of a key to one task, so each input task first deduplicates map-side.
    """

    def deduplicate_arrow_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grouped = pa.table(batch).group_by(batch.column_names, use_threads=False)
            yield from grouped.aggregate([]).to_batches()

    return stream_df.mapInArrow(
        deduplicate_arrow_batches, stream_df.schema
    ).dropDuplicates(list(key_columns))


def deduplicate_events(feed_df: DataFrame) -> DataFrame:
    """Deduplicate a feed on ``event_id``, however often or late an event is redelivered."""
    return deduplicate_stream(feed_df, ["event_id"])


def read_event_stream(
    spark: SparkSession, path: str, trigger_config: TriggerConfig
) -> DataFrame:
    """Stream the valid, deduplicated events of a feed."""
    return deduplicate_events(
        read_feed_stream(spark, path, trigger_config).filter(is_valid_rating())
    )


def read_line_stream(
    spark: SparkSession,
    input_dir: str,
    trigger_config: TriggerConfig,
    in_parts: bool = False,
) -> DataFrame:
    """Stream ``file_name`` and ``line`` from the text files that arrive in ``input_dir``.

    With ``in_parts``, each file arrives as a ``file_name=<name>`` partition of part files, which
    is how a distributed writer outputs a large file.
    """
    reader = _create_stream_reader(spark, trigger_config)
    if in_parts:
        reader = reader.schema("value string, file_name string")
        file_name = F.col("file_name")
    else:
        file_name = source_file_name()
    text_df = reader.text(input_dir, lineSep=LINE_END)
    return text_df.select(
        F.coalesce(file_name, F.lit("")).alias("file_name"),
        F.col("value").alias("line"),
    )


def read_delivery_stream(
    spark: SparkSession, input_dir: str, trigger_config: TriggerConfig
) -> DataFrame:
    """Stream ``delivery`` and ``line`` from text files in ``delivery=<n>`` partitions."""
    reader = _create_stream_reader(spark, trigger_config).schema(
        "value string, delivery bigint"
    )
    return reader.text(input_dir, lineSep=LINE_END).select(
        "delivery", F.col("value").alias("line")
    )


def run_stream(
    stream_df: DataFrame,
    process_batch: Callable[[int, DataFrame], None],
    output: str,
    trigger_config: TriggerConfig,
    output_mode: str = "append",
) -> None:
    """Call ``process_batch(batch_id, batch_df)`` for each micro-batch until the query terminates.

    After a restart, Spark replays the uncommitted batch with the same id, which the tables in
    ``corater.sources.tables`` handle idempotently. Each batch is materialized first, so streaming
    state is updated only once no matter how often ``process_batch`` reads it.
    """
    spark = stream_df.sparkSession

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        with short_lived_pins(spark):
            path = new_materialization_path(spark)
            batch_df.write.parquet(path)
            process_batch(batch_id, spark.read.schema(batch_df.schema).parquet(path))

    for key, value in STATE_STORE_CONF.items():
        spark.conf.set(key, spark.conf.get(key, value))
    trigger_kwargs = (
        {"processingTime": trigger_config.interval}
        if trigger_config.interval
        else {"availableNow": True}
    )
    query = (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(on_batch)
        .option("checkpointLocation", f"{output}/checkpoint")
        .trigger(**trigger_kwargs)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def _create_stream_reader(
    spark: SparkSession, trigger_config: TriggerConfig
) -> DataStreamReader:
    return spark.readStream.option("maxFilesPerTrigger", trigger_config.files_per_batch)
