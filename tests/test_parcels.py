"""Test that co-ratings are shuffled as packed blocks that unpack to the rows of a plain self-join."""

import random

import pyarrow.parquet as pq
import pytest

from corater import Axis, Settings
from corater.operators import parcels, similarity
from corater.operators.matrix import key_by_axis, aggregate_to_cells
from corater.operators.recommender import build_neighbor_lists
from corater.operators.skew import Stripes
from corater.sources.literals import create_literal_table
from corater.workspace import pin
from tests.support import assert_same_rows, collect_rows

ITEMS = [*range(-3, 25), 2**31 - 1, 2**31, -(2**31) - 1, 2**63 - 1]
RATINGS = [1.0, 2.5, 4.0, 5.0, 0.0, -63.5, 63.5, 64.0, 3.7, 1e6]


@pytest.fixture(scope="module")
def cells(spark):
    rng = random.Random(8)
    rows = [
        (user, rng.choice(ITEMS), rng.choice(RATINGS), rng.randint(1, 3), 0)
        for user in [None, *range(20)]
        for _ in range(rng.choice([1, 2, 25, 60]))
    ]
    schema = "user_id bigint, item_id bigint, rating double, trials int, lane int"
    return pin(
        aggregate_to_cells(
            create_literal_table(spark, rows, schema), ["trials", "lane"]
        )
    )


@pytest.fixture
def dealt(monkeypatch):
    """Record the row count of each co-rating shuffle."""
    row_counts = []
    original_summarise = similarity.summarise_pairs

    def spy_summarise(df, *args):
        row_counts.append(df.count())
        return original_summarise(df, *args)

    monkeypatch.setattr(similarity, "summarise_pairs", spy_summarise)
    return row_counts


@pytest.mark.parametrize("mirrored", [False, True])
@pytest.mark.parametrize(
    "kind, stripe", [("bigint", 4), ("bigint", 512), ("string", 16)]
)
def test_blocks_unpack_to_all_co_ratings(cells, kind, stripe, mirrored):
    typed_cells = cells.withColumn("item_id", cells["item_id"].cast(kind))
    key_columns = ["via_id", "lane"]
    keyed_cells = key_by_axis(typed_cells, Axis.ITEM)
    packed = parcels.pack_blocks(
        keyed_cells,
        ["lane"],
        Stripes.find(keyed_cells, key_columns, stripe),
        mirrored,
        ["trials"],
    )
    actual = parcels.unpack_blocks(packed, ["trials"])
    co_ratings = similarity.join_co_rated_cells(typed_cells, Axis.ITEM, ["lane"])
    expected = (
        similarity.mirror_co_ratings(co_ratings, key_columns)
        if mirrored
        else co_ratings
    )
    assert sorted(collect_rows(actual)) == sorted(
        collect_rows(expected.select(*actual.columns))
    )


def test_pair_statistics_shuffle_at_most_one_row_per_cell(cells, dealt):
    expected = similarity.sum_co_ratings(
        similarity.join_co_rated_cells(cells, Axis.ITEM)
    )
    assert_same_rows(similarity.compute_pair_statistics(cells, Axis.ITEM), expected)
    assert dealt[-1] <= cells.count()


def test_top_k_without_min_support_needs_no_shuffle_after_aggregation(cells):
    neighbor_lists = build_neighbor_lists(cells, Settings(k=4))
    plan = neighbor_lists._jdf.queryExecution().executedPlan().toString()
    assert "partial_sum" in plan and "Exchange" not in plan.partition("partial_sum")[0]
    pairs = similarity.similarities(cells, Axis.ITEM).drop("n_common")
    assert_same_rows(neighbor_lists, similarity.find_nearest_neighbors(pairs, 4))


def test_blocks_are_sorted_by_length_before_shuffle(cells):
    pair_stats = similarity.compute_pair_statistics(cells, Axis.USER)
    plan = pair_stats._jdf.queryExecution().executedPlan().toString()
    assert "Sort [" in plan.partition("Exchange hashpartitioning(id_a")[2]
    packed = pin(
        parcels.pack_blocks(key_by_axis(cells, Axis.USER), [], Stripes.none())
    ).coalesce(1)
    sorted_blocks = parcels.sort_blocks_by_length(packed)
    lengths = sorted_blocks.selectExpr(
        "size(others)", "ifnull(numbers.size, 0)"
    ).collect()
    assert lengths == sorted(lengths)
    assert_same_rows(
        parcels.unpack_blocks(sorted_blocks), parcels.unpack_blocks(packed)
    )
