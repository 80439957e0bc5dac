"""Test that heavily replicated rows are packed compactly and unpack losslessly."""

import random

import pytest
from pyspark.sql import functions as F

from corater.functions.bits import (
    take_packed_numbers,
    get_packed_number,
    pack_numbers,
    packed_size,
)
from corater.operators import parcels, scoring
from corater.operators.codes import IdCodes
from corater.operators.matrix import (
    CELL_KEY_COLUMNS,
    Axis,
    key_by_axis,
    aggregate_to_cells,
)
from corater.operators.scoring import Evidence, aggregate_scores
from corater.operators.sizing import estimate_decoded_bytes
from corater.operators.skew import Stripes
from corater.plans.recommending import derive_purchase_ratings
from corater.workspace import pin
from tests.support import session_settings


@pytest.fixture
def no_broadcasts(spark):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def unpack_numbers(packed):
    indices = F.slice(F.sequence(F.lit(0), packed_size(packed)), 1, packed_size(packed))
    return F.transform(indices, lambda index: get_packed_number(packed, index))


def build_evidence(spark, item_expr, similarity_expr):
    cell_columns = "id % 3 AS user_id", "id AS item_id", "1L AS n", "id + 1d AS total"
    edge_columns = (
        "id % 9 AS id",
        f"{item_expr} AS neighbor_id",
        f"{similarity_expr} AS similarity",
    )
    tables = spark.range(9).selectExpr(*cell_columns), spark.range(450).selectExpr(
        *edge_columns
    )
    return Evidence.from_items(*map(pin, tables), 50)


def test_packed_arrays_and_prefixes_round_trip_at_every_bit_width(spark):
    rng = random.Random(5)
    rows = [
        ([rng.getrandbits(width) - 2**62 for _ in range(size)], count)
        for width in range(64)
        for size in (0, 1, 7, 64, 65)
        for count in (rng.randint(0, size), size)
    ]
    df = spark.createDataFrame(rows, "numbers array<bigint>, count int")
    df = pin(df.withColumn("packed", pack_numbers(F.col("numbers"))))
    packed = F.col("packed")
    packed_prefix = take_packed_numbers(packed, F.col("count"))
    actual = df.select(
        "numbers", "count", unpack_numbers(packed), unpack_numbers(packed_prefix)
    ).collect()
    assert len(actual) == len(rows)
    for numbers, count, unpacked, prefix in actual:
        assert (unpacked, prefix) == (numbers, numbers[:count])


@pytest.mark.parametrize("slice_size", [40, 200_000])
def test_scores_match_plain_join_for_common_and_rare_weights(
    spark, no_broadcasts, monkeypatch, slice_size
):
    monkeypatch.setattr(scoring, "CONTRIBUTIONS_PER_SLICE", slice_size)
    item_expr = (
        "CASE id WHEN 0 THEN 1099511627776 WHEN 1 THEN NULL ELSE id % 101 - 50 END"
    )
    evidence = build_evidence(
        spark, item_expr, "if(id = 2, NULL, (id % 200 - 99) / 101)"
    )
    expected = aggregate_scores(
        evidence.links.join(evidence.entries, "source_id")
    ).collect()
    actual = evidence.all_scores().drop("is_marked").collect()
    assert sorted(actual, key=str) == sorted(expected, key=str)


def test_shuffled_lists_use_packed_ids_and_encoded_weights(
    spark, no_broadcasts, monkeypatch
):
    shuffled_lists = []
    original_join = scoring.tiled_join

    def spy_join(links, lists, *args):
        shuffled_lists.append(lists)
        return original_join(links, lists, *args)

    monkeypatch.setattr(scoring, "tiled_join", spy_join)
    build_evidence(spark, "1000000 + id", "1 / (id % 7 + 1)").all_scores()
    sizes = shuffled_lists[0].selectExpr(
        *[f"size(list.{name})" for name in ("_item_id.words", "_weight")]
    )
    assert sizes.distinct().collect() == [(8, 0)]


def test_small_orders_and_line_items_are_each_shuffled_once_by_order_key(
    spark, no_broadcasts
):
    orders = spark.range(4).selectExpr("id AS o_orderkey", "id % 2 AS o_custkey")
    columns = (
        "id % 4 AS l_orderkey",
        "id % 2 + 7 AS l_partkey",
        "double(id) AS l_quantity",
    )
    ratings = derive_purchase_ratings(orders, spark.range(32).selectExpr(*columns))
    assert get_executed_plan(ratings).count("Exchange hashpartitioning(l_orderkey") == 2
    assert sorted(ratings.collect()) == [(0, 7, 3.0), (1, 8, 4.0)]


@pytest.mark.parametrize("mirrored", [False, True])
def test_packed_blocks_use_under_three_bytes_per_co_rating(spark, mirrored):
    columns = "1000000 + id AS user_id", "0L AS item_id", "id % 9 / 2 + 1 AS rating"
    keyed_cells = key_by_axis(
        pin(aggregate_to_cells(spark.range(400).selectExpr(*columns))), Axis.USER
    )
    packed = pin(parcels.pack_blocks(keyed_cells, [], Stripes.none(), mirrored))
    n_pairs = 400 * 399 // 2
    assert parcels.unpack_blocks(packed).count() == n_pairs * (1 + mirrored)
    assert estimate_decoded_bytes(packed) < 3 * n_pairs * (1 + mirrored)


def test_item_ids_are_encoded_before_shuffle_by_user(spark, no_broadcasts):
    columns = "concat('u', id % 5) AS user_id", "concat(repeat('x', 99), id) AS item_id"
    pairs = pin(spark.range(20).selectExpr(*columns))
    codes = IdCodes.of(pairs)
    encoded = codes.encode(pairs, *CELL_KEY_COLUMNS)
    assert (
        get_executed_plan(encoded)
        .partition("Exchange hashpartitioning(")[2]
        .startswith("user_id")
    )
    assert sorted(codes.decode(encoded, *CELL_KEY_COLUMNS).collect()) == sorted(
        pairs.collect()
    )
