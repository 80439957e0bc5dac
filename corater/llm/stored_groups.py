"""A table that is bucketed once and then cogrouped with many request sets without a reshuffle."""

import uuid
from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corater.operators.skew import (
    Stripes,
    get_deterministic_columns,
    estimate_task_count,
)
from corater.workspace import new_materialization_path

# Requests per group that a task holds in memory at once; each is about the size of a stored row.
REQUESTS_PER_TILE = 8_192

_MAX_FILES_SETTING = "spark.sql.sources.bucketing.maxBuckets"


@dataclass(frozen=True)
class StoredGroups:
    """``rows`` in a Parquet table bucketed by ``key``, the ID of one of ``count`` groups."""

    rows: DataFrame
    key: str
    count: int

    @classmethod
    def deal(
        cls, rows: DataFrame, key: str, group_expr: Column, count: int
    ) -> "StoredGroups":
        """Write each row to group ``group_expr`` modulo ``count``.

        The files have the same lifetime as a table materialized with ``pin``.
        """
        spark = rows.sparkSession
        name = f"groups_{uuid.uuid4().hex}"
        count = max(count, 1)
        # Extra buckets help keep groups from sharing a file, and therefore a task.
        n_buckets = min(2 * count, int(spark.conf.get(_MAX_FILES_SETTING)))
        keyed_df = rows.withColumn(key, F.pmod(group_expr, F.lit(count))).repartition(
            n_buckets, key
        )
        keyed_df.write.bucketBy(n_buckets, key).saveAsTable(
            name, "parquet", path=new_materialization_path(spark)
        )
        bucketed_df = spark.table(name)
        # The table is external, so this only drops its catalog entry; ``bucketed_df`` keeps its
        # files and bucketing.
        spark.sql(f"DROP TABLE {name}")
        return cls(bucketed_df, key, count)

    def serve(
        self,
        requests: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Cogroup materialized ``requests`` with the stored rows by ``key`` and apply ``func``.

        Requests are shuffled to their group. A group with more than one tile of requests is
        replicated for each additional tile, which spreads hot groups across tasks.
        """

        def apply_cogrouped(
            requests_df: DataFrame, rows: DataFrame, *keys: str
        ) -> DataFrame:
            return (
                requests_df.groupBy(*keys)
                .cogroup(rows.groupBy(*keys))
                .applyInArrow(func, schema)
            )

        tiles = Stripes.find(requests, [self.key], REQUESTS_PER_TILE)
        if not tiles.needed:
            return apply_cogrouped(requests, self.rows, self.key)
        requests = tiles.assign(requests, "tile", *get_deterministic_columns(requests))
        overflow_dfs = [
            df.filter("tile > 0").repartition(
                estimate_task_count(df.sparkSession), self.key, "tile"
            )
            for df in (requests, tiles.copy(self.rows, "tile"))
        ]
        first_tile_df = apply_cogrouped(
            requests.filter("tile = 0"), self.rows, self.key
        )
        return first_tile_df.union(apply_cogrouped(*overflow_dfs, self.key, "tile"))
