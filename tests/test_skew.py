"""Test that skew handling distributes hot keys across tasks without changing results."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from corater import Axis, Recommender, Settings
from corater.operators import similarity, skew
from corater.operators.codes import IdCodes
from corater.operators.matrix import aggregate_to_cells
from corater.operators.numbering import (
    add_global_row_number,
    add_group_row_number,
    get_values_at_positions,
)
from corater.operators.ranking import top_k_per_group
from corater.operators.recommender import build_neighbor_lists
from corater.operators.similarity import join_co_rated_cells
from corater.sources.dataset import Dataset
from corater.sources.literals import create_literal_table
from corater.workspace import pin
from tests.support import assert_same_rows, collect_rows, session_settings

pytestmark = pytest.mark.usefixtures("as_if_huge")

SKEWED_KEYS = [7] * 600 + [None] * 200 + list(range(100))


@pytest.fixture
def lopsided(spark):
    rows = list(enumerate(random.Random(1).sample(SKEWED_KEYS, len(SKEWED_KEYS))))
    return create_literal_table(spark, rows, "row_no bigint, key bigint")


@pytest.fixture
def twelve_tasks(spark, as_if_huge, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 1_200)
    with session_settings(spark, {"spark.sql.shuffle.partitions": "12"}):
        yield


def get_largest_partition_fraction(df):
    partition_sizes = Counter(collect_rows(df.select(F.spark_partition_id())))
    return max(partition_sizes.values()) / partition_sizes.total()


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, lopsided, how):
    lookup_df = create_literal_table(
        spark, [(7, "a"), (7, "b"), (8, "c"), (None, "d")], "key int, tag string"
    )
    salted_df = skew.salted_join(lopsided, lookup_df, ["key"], how)
    assert_same_rows(salted_df, lopsided.join(lookup_df, "key", how))


@pytest.mark.usefixtures("twelve_tasks")
def test_salted_join_distributes_hot_key_across_partitions(spark, lopsided):
    lookup_df = spark.range(100).toDF("key")
    assert get_largest_partition_fraction(lopsided.join(lookup_df, "key", "left")) > 0.6
    assert (
        get_largest_partition_fraction(
            skew.salted_join(lopsided, lookup_df, ["key"], "left")
        )
        < 0.25
    )


@pytest.mark.usefixtures("twelve_tasks")
def test_salted_join_partitioning_ignores_floating_point_error(spark, lopsided):
    def get_partition_assignments(total):
        df = lopsided.withColumn("total", F.lit(total))
        joined_df = skew.salted_join(df, spark.range(100).toDF("key"), ["key"])
        return joined_df.select("row_no", F.spark_partition_id())

    assert_same_rows(
        get_partition_assignments(0.1 + 0.2 + 0.3),
        get_partition_assignments(0.3 + 0.2 + 0.1),
    )


@pytest.mark.parametrize("broadcast_keys", [1, 100])
def test_tiled_join_matches_plain_join_regardless_of_broadcast_threshold(
    spark, lopsided, monkeypatch, broadcast_keys
):
    monkeypatch.setattr(skew, "BROADCAST_KEYS", broadcast_keys)
    right_df = create_literal_table(
        spark, enumerate([7] * 20 + [8] * 70 + [9]), "other int, key bigint"
    )
    assert_same_rows(
        skew.tiled_join(lopsided, right_df, ["key"]), lopsided.join(right_df, "key")
    )


@pytest.mark.parametrize("broadcast_keys", [100, 20_000])
def test_all_hot_keys_are_split_when_there_are_many(spark, monkeypatch, broadcast_keys):
    monkeypatch.setattr(skew, "BROADCAST_KEYS", broadcast_keys)
    # 15,000 keys with five rows each, one key with 140,000 rows and 1,000 keys with one row each.
    key_expr = "CASE WHEN id < 75000 THEN id % 15000 WHEN id < 215000 THEN -1 ELSE id END AS key"
    df = spark.range(216_000).selectExpr("id", key_expr)
    stripe_counts_df = skew.Stripes.find(df, ["key"], 2).with_count(df, "stripes")
    totals_df = stripe_counts_df.groupBy("stripes").agg(
        F.count_distinct("key"), F.count("*")
    )
    assert_same_rows(
        totals_df, [(1, 1_000, 1_000), (3, 15_000, 75_000), (70_000, 1, 140_000)]
    )


@pytest.mark.usefixtures("twelve_tasks")
def test_long_user_history_is_paired_and_scored_across_partitions(spark):
    ratings_df = spark.range(120).selectExpr(
        "0L AS user_id", "id AS item_id", "id % 5 + 1d AS rating"
    )
    pairs_df = join_co_rated_cells(pin(aggregate_to_cells(ratings_df)), Axis.ITEM)
    assert pairs_df.count() == 120 * 119 // 2
    assert get_largest_partition_fraction(pairs_df) < 0.3
    assert (
        get_largest_partition_fraction(
            Recommender.fit(ratings_df, Settings(k=119)).scores()
        )
        < 0.3
    )


@pytest.mark.usefixtures("twelve_tasks")
def test_explode_range_distributes_long_range_across_partitions(spark):
    ranges_df = create_literal_table(spark, zip([0, 1, 16, 17, 1_000]), "last bigint")
    exploded_df = skew.explode_range(ranges_df, "last", "step")
    expected = [
        (last, step) for last in (1, 16, 17, 1_000) for step in range(1, last + 1)
    ]
    assert_same_rows(exploded_df, expected)
    assert get_largest_partition_fraction(exploded_df) < 0.25


@pytest.mark.usefixtures("twelve_tasks")
def test_row_numbers_are_consecutive_across_partitions(lopsided):
    rows = sorted(collect_rows(lopsided), reverse=True)
    numbered_df, row_count = add_global_row_number(
        lopsided, [F.desc("row_no")], "number"
    )
    assert row_count == len(rows)
    assert_same_rows(
        numbered_df, [(*row, number) for number, row in enumerate(rows, 1)]
    )
    key_counts, expected = Counter(), []
    for row_no, key in rows:
        key_counts[key] += 1
        expected.append((row_no, key, key_counts[key]))
    assert_same_rows(
        add_group_row_number(lopsided, ["key"], [F.desc("row_no")], "number"), expected
    )


def test_task_count_scales_with_output_rows(spark):
    parallelism = spark.sparkContext.defaultParallelism
    row_counts = [
        1,
        2.5 * parallelism * skew.ROWS_PER_TASK,
        10_000 * parallelism * skew.ROWS_PER_TASK,
    ]
    expected = [parallelism, 3 * parallelism, 10_000 * parallelism]
    assert [
        skew.estimate_task_count(spark, row_count) for row_count in row_counts
    ] == expected


def test_get_values_at_positions_skips_out_of_range_positions(lopsided):
    assert get_values_at_positions(
        lopsided, "row_no", lambda total: [total, 1, 1, total + 1]
    ) == [899, 0, 0]


def test_top_k_is_unchanged_when_limit_exceeds_pushdown_threshold(spark, lopsided):
    expected = collect_rows(top_k_per_group(lopsided, ["key"], ["row_no"], 30))
    with session_settings(
        spark, {"spark.sql.optimizer.windowGroupLimitThreshold": "10"}
    ):
        assert_same_rows(top_k_per_group(lopsided, ["key"], ["row_no"], 30), expected)


@pytest.mark.parametrize("axis", Axis)
def test_recommender_plan_avoids_python_udfs_and_unscalable_operators(
    spark, odd_dir, axis
):
    settings = Settings(axis)
    recommender = Recommender.fit(Dataset(spark, odd_dir).ratings(), settings)
    for df in (
        build_neighbor_lists(recommender.cells, settings),
        recommender.recommend(10, True),
    ):
        plan = get_executed_plan(df)
        assert "WindowGroupLimit" in plan and "partial_sum" in plan
        for forbidden in (
            "Python",
            "Arrow",
            "Cartesian",
            "NestedLoop",
            "SinglePartition",
        ):
            assert forbidden not in plan
        assert plan.count("BroadcastExchange") == plan.count("BroadcastHashJoin [_key#")


def get_shuffle_keys(df):
    """Return the hash partitioning columns of each shuffle in the plan, last shuffle first."""
    shuffles = re.findall(r"Exchange hashpartitioning\((.*)\)", get_executed_plan(df))
    return [re.findall(r"(\w+)#", keys) for keys in shuffles]


@pytest.fixture
def titled(spark, odd_dir, as_if_huge):
    string_id_cols = {
        name: F.concat(F.lit("id "), name) for name in ("user_id", "item_id")
    }
    ratings_df = pin(Dataset(spark, odd_dir).ratings().withColumns(string_id_cols))
    return ratings_df, Recommender.fit(ratings_df, Settings(k=5))


def test_ids_are_decoded_with_salted_join_and_only_for_matched_pairs(
    titled, monkeypatch
):
    ratings_df, recommender = titled
    assert get_shuffle_keys(recommender.recommend(500))[0] == ["item_id", "_salt"]
    decode_calls, original_decode = [], IdCodes.decode

    def spy_decode(codes, df, *columns):
        decode_calls.append((df.count(), get_shuffle_keys(df)[0]))
        return original_decode(codes, df, *columns)

    monkeypatch.setattr(IdCodes, "decode", spy_decode)
    holdout_df = pin(
        ratings_df.select("user_id", "item_id").distinct().filter("user_id < 'id 2'")
    )
    match_count = recommender.match(holdout_df, 500).dropna().count()
    assert match_count > 0 and decode_calls == [(match_count, ["user_id"])]


def test_shelves_are_ranked_without_shuffling_scores(spark, odd_dir):
    dataset = Dataset(spark, odd_dir)
    tags_df = dataset.table("films").selectExpr(
        "item_id", "array(item_id % 2, 7L) AS tags"
    )
    shelves_df = Recommender.fit(dataset.ratings(), Settings(k=5)).shelves(tags_df, 3)
    assert "Exchange" not in get_executed_plan(shelves_df).partition("partial_sum")[0]


def test_aggregate_to_cells_prunes_columns_and_pushes_down_null_filter(spark, odd_dir):
    plan = get_executed_plan(aggregate_to_cells(Dataset(spark, odd_dir).ratings()))
    assert "ReadSchema: struct<user_id:bigint,item_id:bigint,rating:double>" in plan
    assert "IsNotNull(user_id)" in plan


def test_co_ratings_are_partitioned_by_first_id_unless_it_is_a_hot_key(
    spark, monkeypatch
):
    item_expr = "explode(array(0L, 1L, 2 + id % 7, 9 + id % 11)) AS item_id"
    ratings_df = spark.range(60).selectExpr(
        "id AS user_id", item_expr, "id % 5 + 1d AS rating"
    )
    cells_df = pin(aggregate_to_cells(ratings_df))
    expected = collect_rows(
        similarity.sum_co_ratings(join_co_rated_cells(cells_df, Axis.ITEM))
    )
    unskewed_df = similarity.compute_pair_statistics(cells_df, Axis.ITEM)
    assert get_shuffle_keys(unskewed_df)[0] == ["id_a"]
    monkeypatch.setattr(similarity, "ROWS_PER_TASK", 100)
    monkeypatch.setattr(similarity, "BUSY_CELLS", 30)
    skewed_df = similarity.compute_pair_statistics(cells_df, Axis.ITEM)
    assert ["id_a"] in get_shuffle_keys(skewed_df) and [
        "id_a",
        "id_b",
    ] in get_shuffle_keys(skewed_df)
    assert_same_rows(unskewed_df, expected)
    assert_same_rows(skewed_df, expected)


def test_user_ids_are_decoded_without_shuffling_ranked_lists(titled, monkeypatch):
    _, recommender = titled
    decode_calls, original_decode = [], IdCodes.decode

    def spy_decode(codes, df, *columns):
        decode_calls.append(
            (columns, "Exchange" in get_executed_plan(df).partition("partial_sum")[0])
        )
        return original_decode(codes, df, *columns)

    monkeypatch.setattr("corater.operators.scoring.CONTRIBUTIONS_PER_SLICE", 10**9)
    monkeypatch.setattr(IdCodes, "decode", spy_decode)
    recommendations_df = recommender.recommend(3)
    assert decode_calls == [(("item_id",), False)]
    order_by = [F.desc("score"), F.desc("item_id")]
    expected_df = top_k_per_group(recommender.scores(), ["user_id"], order_by, 3)
    assert_same_rows(
        recommendations_df, expected_df.select(*recommendations_df.columns)
    )


def test_id_codes_are_consecutive_and_preserve_sort_order(titled):
    id_mapping = sorted(collect_rows(titled[1].codes.book.select("text", "code")))
    assert [code for _, code in id_mapping] == list(range(1, len(id_mapping) + 1))
