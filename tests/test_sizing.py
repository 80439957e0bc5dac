"""Test that broadcasts are limited by row count and row width, regardless of file compression."""

import pytest

from corater.operators import skew
from corater.operators.scoring import Evidence, aggregate_scores
from corater.operators.sizing import (
    BROADCAST_SETTING,
    estimate_decoded_bytes,
    fits_broadcast,
    is_below_broadcast_threshold,
)
from corater.operators.skew import Stripes, explode_range, salted_join
from corater.workspace import pin
from tests.support import assert_same_rows, collect_rows


def has_data_broadcast(df):
    """Return whether the physical plan broadcasts anything other than hot-key counts."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.count("BroadcastHashJoin") > plan.count("BroadcastHashJoin [_key#")


@pytest.fixture(scope="module")
def cells(spark):
    columns = "id % 3 AS user_id", "id AS item_id", "1L AS n", "id + 1d AS total"
    return pin(spark.range(9).selectExpr(*columns))


def edges(spark, count):
    columns = "id div 50 AS id", "id % 50 AS neighbor_id", "1d AS similarity"
    return pin(spark.range(count).selectExpr(*columns))


def test_size_estimate_includes_string_and_nested_value_lengths(spark):
    df = spark.range(10).selectExpr(
        "id AS `a.b`",
        "if(id < 5, repeat('é', 100), NULL) AS text",
        "array(struct(1, 'abc'), NULL) AS nested",
        "map('k', 2) AS tags",
    )
    bytes_per_row = 8 + 8 + 8 + (8 + (8 + 8 + 11) + 8) + (8 + (8 + 9) + (8 + 8))
    assert estimate_decoded_bytes(df) == 10 * bytes_per_row + 5 * 200
    assert estimate_decoded_bytes(df.limit(0)) == 0


def test_large_compressible_model_uses_shuffle_join(spark, cells):
    small, large = (
        Evidence.from_items(cells, edges(spark, n), 50) for n in (450, 5_000_000)
    )
    assert is_below_broadcast_threshold(large.entries) and not fits_broadcast(
        large.entries
    )
    assert has_data_broadcast(small.all_scores()) and not has_data_broadcast(
        large.all_scores()
    )
    assert_same_rows(large.all_scores(), small.all_scores())


def test_histories_above_session_broadcast_limit_use_shuffle_join(spark, cells):
    evidence = Evidence.from_users(cells, edges(spark, 150))
    expected = collect_rows(evidence.all_scores())
    assert has_data_broadcast(evidence.all_scores()) and len(expected) == 27
    spark.conf.set(BROADCAST_SETTING, estimate_decoded_bytes(evidence.entries) - 1)
    try:
        shuffled = evidence.all_scores()
    finally:
        spark.conf.unset(BROADCAST_SETTING)
    assert not has_data_broadcast(shuffled)
    assert_same_rows(shuffled, expected)


def test_very_wide_rows_are_not_auto_broadcast(spark):
    wide_df = pin(spark.range(2_000).selectExpr("id", "repeat('x', 100000) AS title"))
    assert is_below_broadcast_threshold(wide_df) and not has_data_broadcast(
        salted_join(spark.range(10), wide_df, ["id"], "left")
    )


@pytest.mark.parametrize("entries", [10_000, 5_000_000])
def test_exploded_rows_are_never_broadcast(spark, entries):
    ranges_df = pin(spark.range(3).selectExpr("id AS kind", "100000000L AS depth"))
    exploded_df = explode_range(ranges_df, "depth", "place")
    lookup_df = spark.range(entries).selectExpr("id % 3 AS kind", "id AS place")
    joined_df = salted_join(
        exploded_df, lookup_df, ["kind", "place"], stripes=Stripes.none()
    )
    assert is_below_broadcast_threshold(exploded_df) and has_data_broadcast(
        joined_df
    ) == fits_broadcast(lookup_df)
    assert "BuildLeft" not in joined_df._jdf.queryExecution().executedPlan().toString()


def test_contributions_are_prefiltered_before_exact_join(spark, cells, monkeypatch):
    columns = "id % 9 AS id", "id AS neighbor_id", "1d AS similarity"
    evidence = Evidence.from_items(
        cells, pin(spark.range(4_500).selectExpr(*columns)), 500
    )
    pairs = pin(spark.range(30).selectExpr("id % 3 AS user_id", "id AS item_id"))
    input_counts, original_join = [], type(pairs).join

    def spy_join(df, other, *args):
        if other is pairs:
            input_counts.append(df.count())
        return original_join(df, other, *args)

    monkeypatch.setattr(type(pairs), "join", spy_join)
    assert evidence.contributions_to(pairs).count() == 30
    assert len(input_counts) == 1 and input_counts[0] < 90


def test_lists_have_low_size_overhead(spark, cells):
    lists = Evidence.from_items(cells, edges(spark, 450), 50).lists()
    assert estimate_decoded_bytes(lists) < 1.1 * 450 * 16


def test_task_count_grows_with_list_length(spark, cells, as_if_huge, monkeypatch):
    task_counts = []
    original_cut_into_tiles = skew.cut_into_tiles

    def spy_cut_into_tiles(*args):
        task_counts.append(args[-1])
        return original_cut_into_tiles(*args)

    monkeypatch.setattr(skew, "cut_into_tiles", spy_cut_into_tiles)
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 10)
    model = edges(spark, 450)
    for k in (5, 50):
        Evidence.from_items(cells, model.filter(f"neighbor_id < {k}"), k).all_scores()
    assert task_counts[1] > 2 * task_counts[0]


def test_lists_are_downcast_to_32_bits_unless_a_value_overflows(
    spark, cells, as_if_huge
):
    item_expr = "if(id = 0, 1099511627776, id)"
    similarity_expr = "if(id = 1, -1d, 0.5d)"
    columns = (
        "id % 9 AS id",
        f"{item_expr} AS neighbor_id",
        f"{similarity_expr} AS similarity",
    )
    evidence = Evidence.from_items(cells, pin(spark.range(45).selectExpr(*columns)), 5)
    wide_list_counts = evidence.lists().selectExpr(
        "count(list.item_id)", "count(list.weight)"
    )
    assert tuple(wide_list_counts.first()) == (1, 0)
    expected = aggregate_scores(evidence.links.join(evidence.entries, "source_id"))
    assert sorted(evidence.all_scores().drop("is_marked").collect()) == sorted(
        expected.collect()
    )
