"""SparkSession setup for command-line jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Pair and score aggregations have far too many keys for the small first-level hash map.
    "spark.sql.codegen.aggregate.map.twolevel.enabled": "false",
    # Jobs repeat the same few stages, so cache their generated code to avoid recompiling it.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_spark_session(
    app_name: str = "corater", extra_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession, with ``extra_conf`` overriding the defaults."""
    conf = {**DEFAULT_SPARK_CONF, **(extra_conf or {})}
    return SparkSession.builder.appName(app_name).config(map=conf).getOrCreate()
