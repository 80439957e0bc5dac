"""Test that stored tables apply each batch exactly once and stay readable if a merge fails."""

import random
from pathlib import Path
from types import SimpleNamespace

import pytest

from corater import workspace
from corater.plans import erasure
from corater.plans.common_sql import (
    COSINE,
    VALID_LOG,
    neighbors,
    pair_sums_sql,
)
from corater.sources.dataset import Dataset
from corater.sources.literals import create_literal_table
from corater.sources.sinks import write_table
from tests.deliveries import stopped_before_finishing
from tests.support import assert_same_rows, collect_rows, query_duckdb

SCHEMA = "key int, value int"
TABLE_KINDS = ("changes", "snapshots")


def test_incremental_erasure_with_retry_matches_full_rebuild(spark, odd_dir, tmp_path):
    def erase_users(*user_ids):
        path = str(tmp_path / f"{user_ids}.parquet")
        create_literal_table(spark, zip(user_ids), "user_id int").write.parquet(
            path, "ignore"
        )
        return collect_rows(erasure.erase_users_job(spark, store.path, path))

    store = erasure.LogStore(spark, str(tmp_path / "store"))
    erasure.store_log_job(spark, Dataset(spark, odd_dir).path("rating_log"), store.path)
    with stopped_before_finishing("store"):
        erase_users(1, 900)
    erase_users(1, 900)
    assert erase_users(1, 901) == [(900, 901, 1, 0, None)]
    assert erase_users(901) == erase_users() == [] and store.next_id() == 3

    # This user has only one rating, so one log bucket is rewritten and no item pairs change.
    assert erase_users(902) == []
    assert [path.parent.name for path in Path(store.latest()).glob("*/bucket=*")] == [
        "log"
    ]

    retain_filter = "coalesce(user_id NOT IN (1, 900, 901, 902), true)"
    expected_log = query_duckdb(
        f"SELECT * FROM rating_log WHERE {retain_filter}", odd_dir
    )
    assert_same_rows(store.read("log"), expected_log)
    sums_sql = pair_sums_sql(
        f"(SELECT * FROM {VALID_LOG} WHERE {retain_filter})", "item"
    )
    expected_pairs = query_duckdb(
        f"SELECT id_a, id_b, {COSINE}, co_count FROM {sums_sql}", odd_dir
    )
    expected_pairs = [row for row in expected_pairs if row[0] < row[1]]
    assert_same_rows(store.read("similarities"), expected_pairs)

    superseded = collect_rows(
        erasure.list_superseded_job(spark, store.path, str(tmp_path / "list"))
    )
    part_files = map(str, Path(store.path).rglob("part-*"))
    active_files = [
        file
        for file in part_files
        if not any(file.startswith(f"{old_dir}/") for (old_dir,) in superseded)
    ]
    for table, expected in [("log", expected_log), ("similarities", expected_pairs)]:
        table_files = [file for file in active_files if f"/{table}/" in file]
        assert_same_rows(
            spark.read.schema(store.read(table).schema).parquet(*table_files), expected
        )


def test_short_lived_pins_deletes_only_tables_materialized_in_scope(spark):
    def get_table_dir(df):
        return Path(df.inputFiles()[0].removeprefix("file:")).parent

    persistent_dir = get_table_dir(workspace.pin(spark.range(3)))
    with workspace.short_lived_pins(spark):
        temp_dir = get_table_dir(workspace.pin(spark.range(3)))
        assert temp_dir.is_relative_to(
            workspace.get_shared_dir(spark).removeprefix("file:")
        )
    assert persistent_dir.exists() and not temp_dir.exists()


def test_release_materialized_deletes_only_pinned_tables(spark, tmp_path):
    pinned_df = workspace.pin(spark.range(3))
    external_df = write_table(spark.range(3), str(tmp_path / "own"))
    paths = [
        Path(df.inputFiles()[0].removeprefix("file:"))
        for df in (pinned_df, external_df)
    ]
    workspace.release_materialized(pinned_df, external_df)
    assert [path.exists() for path in paths] == [False, True]


def test_get_shared_dir_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        sparkContext=spark_context, conf={"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert workspace.get_shared_dir(configured_session) == "hdfs:///shared"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        workspace.get_shared_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
