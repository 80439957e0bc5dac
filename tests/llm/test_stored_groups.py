"""Tests that each request is served with all rows of its group, without shuffling the groups."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from corater.llm import stored_groups
from corater.llm.stored_groups import StoredGroups
from corater.workspace import pin
from tests.support import collect_rows


@pytest.fixture(scope="module")
def groups(spark):
    return StoredGroups.deal(spark.range(30), "group", F.col("id"), 3)


def summarize_requests(groups, requests_df):
    """Return each request's number, the sum of its group's IDs and its tile's request count."""

    def summarize_tile(tile_requests, group_rows):
        total = sum(group_rows["id"].to_pylist())
        size = len(tile_requests)
        summary_columns = [
            pa.array([value] * size, pa.int64()) for value in (total, size)
        ]
        return pa.table(
            [tile_requests["no"], *summary_columns], ["no", "total", "size"]
        )

    return groups.serve(
        pin(requests_df), summarize_tile, "no bigint, total bigint, size bigint"
    )


def test_shuffles_only_requests_and_leaves_no_catalog_tables(spark, groups):
    result_df = summarize_requests(
        groups, spark.range(2).selectExpr("id AS no", "id AS group")
    )
    assert (
        result_df._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    )
    assert sorted(collect_rows(result_df)) == [(0, 135, 1), (1, 145, 1)]
    assert spark.sql("SHOW TABLES LIKE 'groups_*'").isEmpty()


def test_requests_for_hot_group_are_split_across_tiles(spark, groups, monkeypatch):
    monkeypatch.setattr(stored_groups, "REQUESTS_PER_TILE", 50)
    requests_df = spark.range(400).selectExpr("id AS no", "least(id, 2) AS group")
    request_ids, totals, sizes = zip(
        *sorted(collect_rows(summarize_requests(groups, requests_df)))
    )
    assert request_ids == tuple(range(400)) and totals == (135, 145, *[155] * 398)
    assert max(sizes) <= 100
