"""Erase users from a stored rating log and from the item similarities derived from it.

Each erasure publishes a new version of the store, rewriting only the buckets affected by those
users. Versions are published atomically, so an interrupted run can safely be retried.

The library never deletes a caller-supplied path. Superseded buckets are no longer read, but they
remain on disk and still contain the erased rows. ``list_superseded_job`` lists them for the
store's owner; once those folders are deleted, no file contains data for the erased users.
"""

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corater.functions.ratings import is_valid_rating
from corater.operators.incremental import ITEM_PAIR
from corater.operators.key_filter import KeyFilter
from corater.operators.matrix import Axis
from corater.operators.similarity import Measure, rename_pair_columns
from corater.operators.skew import salted_join
from corater.plans.similarity import pair_similarities
from corater.sources import files
from corater.sources.dataset import SCHEMAS, Dataset
from corater.sources.literals import create_literal_table
from corater.sources.readers import read_unfiltered_log
from corater.sources.sinks import COMPACT_CODEC, write_lines
from corater.sources.tables import BatchFolders, bucket_count
from corater.workspace import new_temp_path, pin, short_lived_pins

ADULT_AGE = 18

# Schema and bucketing column for each table.
_TABLES = {
    "log": (SCHEMAS["rating_log"], "user_id"),
    "similarities": (
        "item_a bigint, item_b bigint, similarity double, co_count bigint",
        "item_a",
    ),
}
_REPORT = "item_a bigint, item_b bigint, old_co_count bigint, co_count bigint, similarity double"


class LogStore(BatchFolders):
    """Versioned store for the bucketed ``log`` and ``similarities`` tables.

    Each bucket is read from the latest version that wrote it.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.buckets = range(bucket_count(spark, path))

    def read(self, table: str, buckets: Collection[int] | None = None) -> DataFrame:
        """Read a table's current rows from the given buckets (all buckets by default)."""
        bucket_paths = self._current(table)
        paths = [
            bucket_paths[bucket]
            for bucket in (self.buckets if buckets is None else buckets)
        ]
        return self.spark.read.schema(_TABLES[table][0]).parquet(*paths)

    def buckets_of(self, table: str, rows: DataFrame) -> list[int]:
        """Return the IDs of the table buckets that the keys in ``rows`` hash to."""
        return [
            bucket
            for (bucket,) in rows.select(self._bucket(table)).distinct().collect()
        ]

    def write(
        self,
        version_dir: str,
        table: str,
        rows: DataFrame,
        buckets: Collection[int],
        unchanged_rows: DataFrame | None = None,
    ) -> None:
        """Write ``rows`` and any ``unchanged_rows`` as a version's full contents of ``buckets``.

        ``unchanged_rows`` come directly from ``read``, so they are already grouped by bucket and
        are not shuffled.
        """
        bucketed = rows.select("*", self._bucket(table)).hint("rebalance", "bucket")
        if unchanged_rows is not None:
            bucketed = bucketed.unionByName(
                unchanged_rows.select("*", self._bucket(table))
            )
        bucketed.write.partitionBy("bucket").parquet(
            f"{version_dir}/{table}", compression=COMPACT_CODEC
        )
        for bucket in set(buckets) - self._written(version_dir, table).keys():
            files.touch(self.spark, f"{version_dir}/{table}/bucket={bucket}/_empty")

    def superseded(self) -> list[str]:
        """List obsolete folders: superseded buckets and partial output from interrupted runs."""
        published_dirs = self.folders().values()
        names = files.list_directory(self.spark, self.path)
        obsolete_dirs = {
            f"{self.path}/{name}" for name in names if name.startswith("batch-")
        }
        for table in _TABLES:
            for version_dir in published_dirs:
                obsolete_dirs.update(self._written(version_dir, table).values())
            obsolete_dirs -= set(self._current(table).values())
        return sorted(obsolete_dirs - set(published_dirs))

    def _current(self, table: str) -> Mapping[int, str]:
        versions = [
            self._written(version_dir, table) for version_dir in self.folders().values()
        ]
        if not versions:
            raise FileNotFoundError(f"No log has been stored at {self.path}")
        return {
            bucket: path
            for bucket_paths in versions
            for bucket, path in bucket_paths.items()
        }

    def _written(self, version_dir: str, table: str) -> dict[int, str]:
        names = [
            name
            for name in files.list_directory(self.spark, f"{version_dir}/{table}")
            if "=" in name
        ]
        return {
            int(name.split("=")[1]): f"{version_dir}/{table}/{name}" for name in names
        }

    def _bucket(self, table: str) -> Column:
        return F.pmod(F.xxhash64(_TABLES[table][1]), F.lit(len(self.buckets))).alias(
            "bucket"
        )


def store_log_job(
    spark: SparkSession, log: str, store: str, garbled: str | None = None
) -> DataFrame:
    """Store a full rating log and its co-rated item similarities, and return the similarities.

    Fields that cannot be parsed are stored as nulls. If ``garbled`` is set, the malformed lines
    are also written verbatim to that path, which is not covered by erasure.
    """
    log_store = LogStore(spark, store)

    def write_version(version_dir: str) -> None:
        with short_lived_pins(spark):
            rows = read_unfiltered_log(spark, log, garbled)
            log_store.write(version_dir, "log", rows, log_store.buckets)
            log_store.write(
                version_dir,
                "similarities",
                _compute_item_similarities(rows),
                log_store.buckets,
            )

    log_store.publish(0, write_version)
    return log_store.read("similarities")


def erase_users_job(spark: SparkSession, store: str, users: str) -> DataFrame:
    """Erase the ``user_id`` values in the ``users`` table and return the affected item pairs.

    Affected pairs are recomputed from the remaining users' ratings, because subtracting the erased
    ratings would leave floating-point residue. A pair with no remaining co-raters is reported with
    a count of 0 and removed from the store. Users who are not in the store are ignored.
    """
    log_store = LogStore(spark, store)
    user_ids = pin(
        spark.read.parquet(users).select(F.col("user_id").cast("bigint")).distinct()
    )
    user_buckets = log_store.buckets_of("log", user_ids)
    bucket_rows = log_store.read("log", user_buckets)
    erased_rows = salted_join(bucket_rows, user_ids, ["user_id"], "left_semi")
    if erased_rows.isEmpty():
        return create_literal_table(spark, [], _REPORT)

    def write_version(version_dir: str) -> None:
        affected_pairs = pin(_compute_item_similarities(erased_rows).select(*ITEM_PAIR))
        item_ids = pin(erased_rows.select("item_id").distinct())
        item_ratings = pin(
            salted_join(log_store.read("log"), item_ids, ["item_id"], "left_semi")
        )
        recomputed = _compute_item_similarities(
            salted_join(item_ratings, user_ids, ["user_id"], "left_anti")
        )
        pair_buckets = log_store.buckets_of("similarities", affected_pairs)
        item_filter = KeyFilter.of(item_ids, ["item_id"])
        pair_filter = KeyFilter.of(affected_pairs, ITEM_PAIR)
        recomputed = (
            pair_filter.mark(recomputed, ITEM_PAIR, "may_change")
            .filter("may_change")
            .drop("may_change")
        )
        candidates, unaffected = _split_affected_pairs(
            log_store.read("similarities", pair_buckets), item_filter, pair_filter
        )
        old_counts = candidates.select(
            *ITEM_PAIR, F.col("co_count").alias("old_co_count")
        )
        changes = pin(
            affected_pairs.join(old_counts, ITEM_PAIR).join(
                recomputed, ITEM_PAIR, "left"
            )
        )
        changes.fillna(0, ["co_count"]).write.parquet(f"{version_dir}/affected.parquet")

        updated = changes.filter("co_count > 0").drop("old_co_count")
        false_positives = candidates.join(affected_pairs, ITEM_PAIR, "left_anti")
        log_store.write(
            version_dir,
            "similarities",
            false_positives.unionByName(updated),
            pair_buckets,
            unaffected,
        )
        remaining_rows = salted_join(bucket_rows, user_ids, ["user_id"], "left_anti")
        log_store.write(version_dir, "log", remaining_rows, user_buckets)

    with short_lived_pins(spark):
        log_store.publish(log_store.next_id(), write_version)
    return spark.read.schema(_REPORT).parquet(f"{log_store.latest()}/affected.parquet")


def list_superseded_job(spark: SparkSession, store: str, output: str) -> DataFrame:
    """Write the paths of store folders that still contain erased rows, for the owner to delete.

    Do not run this while a job is writing to the store: its unpublished version would be listed.
    """
    folders = create_literal_table(
        spark, zip(LogStore(spark, store).superseded()), "folder string"
    )
    write_lines(folders, F.col("folder"), f"{output}/superseded")
    return folders


def erase_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the item pairs affected by erasing minors and users without a profile."""
    data = Dataset(spark, data_dir)
    temp_dir = new_temp_path(spark, "erasure")
    retained_users = data.table("raters").filter(
        F.isnull("age") | (F.col("age") >= ADULT_AGE)
    )
    users = data.table("rating_log").select("user_id").dropna().distinct()
    users.join(retained_users, "user_id", "left_anti").write.parquet(
        f"{temp_dir}/users.parquet"
    )
    store_log_job(spark, data.path("rating_log"), f"{temp_dir}/store")
    return erase_users_job(spark, f"{temp_dir}/store", f"{temp_dir}/users.parquet")


def _split_affected_pairs(
    pairs: DataFrame, item_filter: KeyFilter, pair_filter: KeyFilter
) -> list[DataFrame]:
    """Split stored pairs into those possibly affected by an erasure and those definitely not."""
    flagged = pair_filter.mark(pairs, ITEM_PAIR, "has_pair")
    for column in ITEM_PAIR:
        flagged = item_filter.mark(flagged, [column], f"has_{column}")
    may_change = F.expr("has_pair AND has_item_a AND has_item_b")
    return [
        flagged.filter(condition).select(*pairs.columns)
        for condition in (may_change, ~may_change)
    ]


def _compute_item_similarities(rows: DataFrame) -> DataFrame:
    pairs = pair_similarities(rows.filter(is_valid_rating()), Axis.ITEM, Measure.COSINE)
    return rename_pair_columns(pairs, Axis.ITEM)
