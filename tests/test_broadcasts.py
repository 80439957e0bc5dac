"""Tests that reports never broadcast tables with many rows, even if their files are small."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from corater.operators import crowds, sizing, skew
from corater.operators.catalog import unpivot_film_genres
from corater.operators.matrix import Axis, aggregate_to_cells
from corater.operators.scoring import Evidence
from corater.operators.similarity import Measure
from corater.operators.sizing import (
    fits_broadcast,
    guard_broadcast,
    is_below_broadcast_threshold,
)
from corater.workspace import pin

# Safe to broadcast: hot-key counts, partition offsets and genre names do not grow with the ratings.
BOUNDED_KEYS = {"_key", "_range", "flag_no"}


def broadcast_keys(df):
    """Return the first join key of each broadcast hash join in the physical plan."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return set(re.findall(r"BroadcastHashJoin \[.*?(\w+)#", plan))


@pytest.fixture
def planned(spark, monkeypatch):
    """Record the broadcast join keys of each action, with a row limit that no table can meet."""
    join_keys = set()
    dataframe_cls = type(spark.range(0))

    def spy_on(cls, method_name, get_df):
        original_method = getattr(cls, method_name)

        def wrapper(self, *args, **kwargs):
            join_keys.update(broadcast_keys(get_df(self)))
            return original_method(self, *args, **kwargs)

        monkeypatch.setattr(cls, method_name, wrapper)

    spy_on(DataFrameWriter, "parquet", lambda writer: writer._df)
    for method_name in ("collect", "count", "isEmpty"):
        spy_on(dataframe_cls, method_name, lambda df: df)
    monkeypatch.setattr(sizing, "BROADCAST_ROWS", -1)
    return join_keys


@pytest.fixture
def small_heap(monkeypatch):
    monkeypatch.setattr(sizing, "driver_heap", lambda spark: 750 << 20, raising=False)


def test_millions_of_narrow_rows_use_shuffle_join(spark):
    small_df, large_df = (
        pin(spark.range(n).selectExpr("id div 1000 AS id")) for n in (9, 4_000_000)
    )
    assert (
        is_below_broadcast_threshold(large_df)
        and sizing.estimate_decoded_bytes(large_df) < sizing.BROADCAST_BYTES
    )
    assert fits_broadcast(small_df) and not fits_broadcast(large_df)
    assert broadcast_keys(spark.range(9).join(guard_broadcast(small_df), "id", "left"))
    assert not broadcast_keys(
        spark.range(9).join(guard_broadcast(large_df), "id", "left")
    )


@pytest.mark.parametrize("users, fit", [(6_000, True), (600_000, False)])
def test_rating_histories_are_broadcast_only_for_few_users(spark, users, fit):
    columns = (
        f"id % {users} AS user_id",
        f"id div {users} AS item_id",
        "1L AS n",
        "4d AS total",
    )
    cells_df = pin(spark.range(600_000).selectExpr(*columns))
    edges_df = pin(
        spark.range(9).selectExpr("id", "id + 1 AS neighbor_id", "1d AS similarity")
    )
    scores_df = Evidence.from_users(cells_df, edges_df).all_scores()
    assert (
        is_below_broadcast_threshold(cells_df)
        and ("source_id" in broadcast_keys(scores_df)) == fit
    )


def test_raters_of_hot_item_are_not_broadcast(spark, planned, monkeypatch):
    monkeypatch.setattr(crowds, "CROWD", 16)
    columns = (
        "id div 2 AS user_id",
        "if(id % 2 = 0, -1, id div 8) AS item_id",
        "4d AS rating",
    )
    cells_df = pin(aggregate_to_cells(spark.range(80).selectExpr(*columns)))
    assert (
        crowds.find_candidate_co_ratings(
            cells_df, Axis.USER, Measure.COSINE, 3, 2
        ).count()
        == 120
    )
    assert planned <= BOUNDED_KEYS


def test_long_rating_histories_are_shuffled_with_small_driver_heap(spark, small_heap):
    columns = "id div 500 AS user_id", "id % 500 AS item_id", "1L AS n", "4d AS total"
    cells_df = pin(spark.range(1_000_000).selectExpr(*columns))
    edges_df = pin(
        spark.range(9).selectExpr("id", "id + 1 AS neighbor_id", "1d AS similarity")
    )
    scores_df = Evidence.from_users(cells_df, edges_df).all_scores()
    assert is_below_broadcast_threshold(cells_df) and "source_id" not in broadcast_keys(
        scores_df
    )
    assert scores_df.groupBy("score").count().collect() == [(4.0, 9 * 500)]


def test_hot_key_counts_are_not_auto_broadcast_above_key_limit(spark, monkeypatch):
    monkeypatch.setattr(skew, "BROADCAST_KEYS", 4)
    links_df = pin(spark.range(600).selectExpr("id % 20 AS source_id", "id AS user_id"))
    counts_df = skew.Stripes.find(links_df, ["source_id"], 10).with_count(
        links_df, "stripes"
    )
    plan = counts_df._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"BroadcastHashJoin \[_key#\w+, _lane#", plan)
    assert counts_df.groupBy("stripes").count().collect() == [(3, 600)]


@pytest.mark.parametrize("count, fit", [(1_000, True), (450_000, False)])
def test_prediction_pairs_broadcast_size_includes_hash_table_overhead(
    spark, small_heap, count, fit
):
    columns = "id AS user_id", "id AS item_id", "1L AS n", "4d AS total"
    cells_df = pin(spark.range(1).selectExpr(*columns))
    edges_df = pin(
        spark.range(9).selectExpr(
            "0L AS id", "id + 1 AS neighbor_id", "1d AS similarity"
        )
    )
    pairs_df = pin(
        spark.range(count).selectExpr("id div 500 AS user_id", "id % 500 AS item_id")
    )
    scores_df = Evidence.from_items(cells_df, edges_df, 9).scores_of(pairs_df)
    plan = scores_df._jdf.queryExecution().executedPlan().toString()
    assert bool(re.search(r"BroadcastHashJoin \[user_id#\w+, item_id#", plan)) == fit
    assert sorted(scores_df.collect()) == [(0, item, 4.0) for item in range(1, 10)]


def test_neighbor_lists_are_shuffled_with_small_driver_heap(spark, small_heap):
    cells_df = pin(
        spark.range(9).selectExpr(
            "0L AS user_id", "id AS item_id", "1L n", "4d AS total"
        )
    )
    columns = "id div 50 AS id", "id % 50 AS neighbor_id", "1d AS similarity"
    edges_df = pin(spark.range(1_000_000).selectExpr(*columns))
    scores_df = Evidence.from_items(cells_df, edges_df, 50).all_scores(cells_df)
    assert is_below_broadcast_threshold(edges_df) and "source_id" not in broadcast_keys(
        scores_df
    )
    assert sorted(scores_df.collect()) == [
        (0, item, 4.0, item < 9) for item in range(50)
    ]


def test_broadcasts_genre_lookup_instead_of_film_flags(spark):
    films_df = pin(
        spark.range(1_000).selectExpr("id AS item_id", "array(1, 0, 1) AS genre_flags")
    )
    genres_rdd = spark.sparkContext.parallelize(
        [("Action", 0), ("Comedy", 1), ("Drama", 2)], 1
    )
    result_df = unpivot_film_genres(
        films_df, spark.createDataFrame(genres_rdd, "genre string, flag_no bigint")
    )
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert "BuildRight" in plan and "BuildLeft" not in plan
    assert sorted(result_df.groupBy("genre").count().collect()) == [
        ("Action", 1_000),
        ("Drama", 1_000),
    ]
