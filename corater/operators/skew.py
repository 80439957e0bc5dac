"""Skew-resistant joins for data in which one key holds a large share of the rows.

Hot keys are detected by counting and then split into salt buckets (stripes). Salting only affects
where a row is processed: results are the same whichever keys are salted, and no row is dropped.
"""

import math
import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corater.operators.sizing import fits_broadcast, is_below_broadcast_threshold
from corater.workspace import pin

# Bucket counts (12 bytes per key) are broadcast for up to this many hot keys, and shuffled beyond.
BROADCAST_KEYS = 500_000

# Target rows per salt bucket in a join without fan-out.
ROWS_PER_STRIPE = 4_096

# Target rows per side of one tile in a many-to-many join.
ROWS_PER_TILE_SIDE = 512

# Target maximum output rows per task, so that its hash tables and sorts do not spill.
ROWS_PER_TASK = 1_500_000

_TILE = ("_left_stripe", "_right_stripe")


def estimate_task_count(spark: SparkSession, output_rows: float = 0) -> int:
    """Estimate the task count for a stage that fans out to about ``output_rows`` rows.

    Adaptive query execution sizes a stage by its input bytes and would give such a stage too few
    tasks. The count is rounded up to a multiple of the core count. If the output size is unknown,
    it falls back to the session's shuffle partitions, with at least one task per core.
    """
    num_cores = spark.sparkContext.defaultParallelism
    default_tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), num_cores)
    return (
        math.ceil(output_rows / ROWS_PER_TASK / num_cores) * num_cores or default_tasks
    )


@dataclass(frozen=True)
class Stripes:
    """The number of salt buckets for each key. Applies to any table that has the key columns.

    ``hot`` is a materialised table with the bucket ``_count`` of each of the ``hot_keys`` keys
    that have several buckets, keyed by their ``fingerprint`` hash. ``load`` is the sum of all
    per-key loads, ``squared_load`` the sum of their squares, and ``hot_squared_load`` the sum of
    squares over the hot keys only.
    """

    fingerprint: Column | None = None
    hot: DataFrame | None = None
    hot_keys: int = 0
    load: float = 0.0
    squared_load: float = 0.0
    hot_squared_load: float = 0.0

    @classmethod
    def none(cls) -> "Stripes":
        """Return an instance that applies no salting, for a table known to have no hot keys."""
        return cls()

    @classmethod
    def find(
        cls, rows: DataFrame, key: Sequence[str], size: int, load: Column | None = None
    ) -> "Stripes":
        """Scan ``rows`` for keys whose total ``load`` (default: row count) exceeds ``size``."""
        dtypes = dict(rows.dtypes)
        key_exprs = ", ".join(f"try_cast(`{name}` AS {dtypes[name]})" for name in key)
        fingerprint = F.expr(f"xxhash64({key_exprs})")
        # One row per hot key, plus one row with a null key that aggregates all other keys.
        key_loads = pin(
            rows.groupBy(fingerprint.alias("key"))
            .agg(F.sum(F.lit(1) if load is None else load).cast("double").alias("load"))
            .groupBy(F.expr(f"if(load > {size}, key, NULL)").alias("_key"))
            .agg(
                F.sum("load").alias("load"), F.expr("sum(load * load)").alias("square")
            )
        )
        hot_squared_load_sql = "sum(square) FILTER (WHERE _key IS NOT NULL)"
        totals = key_loads.selectExpr(
            "count(_key)", "sum(load)", "sum(square)", hot_squared_load_sql
        ).first()
        bucket_counts = key_loads.filter("_key IS NOT NULL").selectExpr(
            "_key", f"int(ceil(load / {size})) _count"
        )
        return cls(fingerprint, bucket_counts, *(total or 0 for total in totals))

    @property
    def needed(self) -> bool:
        """Whether any key needs salting."""
        return self.hot_keys > 0

    def with_count(self, rows: DataFrame, name: str) -> DataFrame:
        """Add a column with the number of salt buckets for each row's key."""
        if not self.needed:
            return rows.withColumn(name, F.lit(1))
        if self.hot_keys <= BROADCAST_KEYS:
            keyed = rows.withColumn("_key", self.fingerprint)
            joined = keyed.join(F.broadcast(self.hot), "_key", "left")
        else:
            joined = self._shuffled_counts(rows)
        return joined.withColumn(name, F.coalesce("_count", F.lit(1))).drop(
            "_key", "_count"
        )

    def assign(
        self, rows: DataFrame, name: str, *hash_columns: str | Column
    ) -> DataFrame:
        """Add a salt column derived only from ``hash_columns``, so retries are deterministic."""
        if not self.needed:
            return rows.withColumn(name, F.lit(0))
        return self.with_count(rows, name).withColumn(
            name, hash_salt(name, *hash_columns)
        )

    def copy(self, rows: DataFrame, name: str) -> DataFrame:
        """Replicate each row once per salt bucket of its key."""
        all_salts = F.explode(F.sequence(F.lit(0), F.col(name) - 1))
        return self.with_count(rows, name).withColumn(name, all_salts)

    def _shuffled_counts(self, rows: DataFrame) -> DataFrame:
        """Attach the bucket counts with a shuffle join that is itself salted on the hottest keys."""
        # Fewer than BROADCAST_KEYS keys can each have more than this share of all buckets.
        threshold = self.hot.agg(F.sum("_count")).first()[0] / BROADCAST_KEYS
        is_hottest = F.col("_count") > threshold
        hottest_salts = Stripes(
            self.fingerprint, self.hot.filter(is_hottest), BROADCAST_KEYS
        )
        salt_values = F.sequence(
            F.lit(0), F.when(is_hottest, F.col("_count") - 1).otherwise(0)
        )
        replicated_counts = self.hot.withColumn("_lane", F.explode(salt_values))
        return (
            hottest_salts.assign(rows, "_lane", *get_deterministic_columns(rows))
            .withColumn("_key", self.fingerprint)
            .join(replicated_counts.hint("merge"), ["_key", "_lane"], "left")
            .drop("_lane")
        )


def hash_salt(num_buckets: str | Column, *hash_columns: str | Column) -> Column:
    """Hash ``hash_columns`` to a salt in the range [0, ``num_buckets``)."""
    return F.pmod(F.xxhash64(*hash_columns), num_buckets).cast("int")


def get_deterministic_columns(rows: DataFrame) -> list[str]:
    """Return the columns that are safe to derive a salt from.

    A floating-point sum can change when a lost task is recomputed. If that moved the row to
    another bucket, it would be dropped or duplicated. Maps cannot be hashed.
    """
    return [
        name for name, dtype in rows.dtypes if not re.search("double|float|map<", dtype)
    ]


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    key: Sequence[str],
    how: str = "inner",
    stripes: Stripes | None = None,
    stripe_rows: int | None = None,
) -> DataFrame:
    """Join ``rows``, which may be skewed on ``key``, to the lookup ``table``.

    The table is broadcast if it passes ``fits_broadcast``; ``rows`` never is. Otherwise hot keys
    are salted, and only the table rows for those keys are replicated to each bucket. Rows that
    match on all ``get_deterministic_columns`` share a bucket. Iterative callers can compute
    ``stripes`` once and reuse it. ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A salted join cannot be of type {how!r}")
    if fits_broadcast(table):
        return rows.join(F.broadcast(table), list(key), how)

    def prevent_broadcast(df: DataFrame) -> DataFrame:
        # Spark may broadcast either side of an inner join, and its size estimate ignores the rows
        # added by an explode. A downstream filter can turn a left join into an inner join.
        may_broadcast_rows = (
            how == "inner" or how == "left" and is_below_broadcast_threshold(rows)
        )
        return (
            df.hint("merge")
            if may_broadcast_rows or is_below_broadcast_threshold(table)
            else df
        )

    if stripes is None:
        stripes = compute_lookup_salts(rows, key, stripe_rows)
    if not stripes.needed:
        return rows.join(prevent_broadcast(table), list(key), how)
    salted = stripes.assign(rows, "_salt", *get_deterministic_columns(rows))
    return salted.join(
        prevent_broadcast(stripes.copy(table, "_salt")), [*key, "_salt"], how
    ).drop("_salt")


def compute_lookup_salts(
    rows: DataFrame, key: Sequence[str], stripe_rows: int | None = None
) -> Stripes:
    """Compute the salt buckets for ``salted_join``, by default of ``ROWS_PER_STRIPE`` rows each."""
    return Stripes.find(rows, key, stripe_rows or ROWS_PER_STRIPE)


def cut_into_tiles(
    left: DataFrame,
    right: DataFrame,
    key: Sequence[str],
    stripes: tuple[Stripes, Stripes],
    tasks: int,
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Co-partition two tables so that each pair of rows with equal keys shares exactly one tile.

    Each row is assigned to one salt bucket of its own side and replicated to every bucket of the
    other. Returns both tables and the columns that identify a tile.
    """
    tile_key = list(key)

    def salt_and_replicate(
        df: DataFrame, other_df: DataFrame, salts: Stripes, salt_column: str
    ) -> tuple:
        if not salts.needed:
            return df, other_df
        tile_key.append(salt_column)
        hash_columns = get_deterministic_columns(df.drop(*_TILE))
        return salts.assign(df, salt_column, *hash_columns), salts.copy(
            other_df, salt_column
        )

    left, right = salt_and_replicate(left, right, stripes[0], _TILE[0])
    right, left = salt_and_replicate(right, left, stripes[1], _TILE[1])
    return (
        left.repartition(tasks, *tile_key),
        right.repartition(tasks, *tile_key),
        tile_key,
    )


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    key: Sequence[str],
    stripes: tuple[Stripes, Stripes] | None = None,
    output_rows: float = 0,
) -> DataFrame:
    """Run a many-to-many inner join that spreads each hot key's output across many tasks.

    Unless ``stripes`` is given, keys are counted on both sides first, so each side is read twice.
    For very wide rows, set ``output_rows`` to the equivalent number of normal-width output rows.
    """
    stripes = stripes or (compute_tile_salts(left, key), compute_tile_salts(right, key))
    # Upper bound on the output row count; exact for a self-join.
    max_pairs = math.sqrt(stripes[0].squared_load * stripes[1].squared_load)
    num_tasks = estimate_task_count(left.sparkSession, max(max_pairs, output_rows))
    left, right, tile_key = cut_into_tiles(left, right, key, stripes, num_tasks)
    return left.join(right.hint("merge"), tile_key).drop(*_TILE)


def compute_tile_salts(rows: DataFrame, key: Sequence[str]) -> Stripes:
    """Compute the salt buckets for one side of ``tiled_join``."""
    return Stripes.find(rows, key, ROWS_PER_TILE_SIDE)


def explode_range(rows: DataFrame, end_column: str, name: str) -> DataFrame:
    """Repeat each row for ``name`` = 1 to ``end_column``, spreading long ranges across tasks."""
    chunk_starts = F.sequence(
        F.lit(1).cast("bigint"),
        F.col(end_column),
        F.lit(ROWS_PER_STRIPE).cast("bigint"),
    )
    chunks = rows.filter(F.col(end_column) > 0).withColumn(
        "_start", F.explode(chunk_starts)
    )
    chunk_end = F.least(F.col("_start") + (ROWS_PER_STRIPE - 1), F.col(end_column))
    return (
        chunks.repartition(
            estimate_task_count(rows.sparkSession), *get_deterministic_columns(chunks)
        )
        .withColumn(name, F.explode(F.sequence("_start", chunk_end)))
        .drop("_start")
    )
