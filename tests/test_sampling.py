"""Test that samples are correctly sized, uniform and deterministic."""

from collections import Counter, defaultdict
from hashlib import md5
from itertools import product

import pytest

from corater.operators.matrix import Axis, count_by_rating_value
from corater.operators.sampling import (
    VALUES_PER_TASK,
    cap_interactions,
    cap_rating_counts,
)
from corater.plans import preparation
from corater.plans.common_sql import VALID_EVENTS, VALID_LOG
from corater.sources.dataset import Dataset
from corater.streaming.activity import stream_capped_histories
from corater.workspace import pin
from tests.support import (
    assert_same_rows,
    collect_rows,
    run_queries_concurrently,
    query_duckdb,
)

# Maps each sampling query to the SQL for its source rows.
SOURCE_SQL = {
    preparation.cap_user_interactions: f"SELECT user_id, line_no, item_id, rating FROM {VALID_LOG}",
    preparation.cap_item_interactions: f"SELECT item_id, line_no, user_id, rating FROM {VALID_LOG}",
    stream_capped_histories: f"SELECT user_id, event_id, item_id, rating FROM {VALID_EVENTS}",
}


@pytest.fixture(scope="module")
def result_of(spark, odd_dir, medium_dir):
    return run_queries_concurrently(spark, product(SOURCE_SQL, [odd_dir, medium_dir]))


@pytest.mark.parametrize("query", SOURCE_SQL)
@pytest.mark.parametrize("dataset", ["odd_dir", "medium_dir"])
def test_samples_up_to_500_rows_from_each_history(result_of, request, dataset, query):
    data_dir = request.getfixturevalue(dataset)
    histories = defaultdict(list)
    samples = defaultdict(list)
    for entity_id, *row in sorted(query_duckdb(SOURCE_SQL[query], data_dir)):
        histories[entity_id].append(row)
    for entity_id, sample_rank, *row, n_ratings in sorted(
        collect_rows(result_of(query, data_dir))
    ):
        samples[entity_id].append(tuple(row))
        assert (sample_rank, n_ratings) == (
            len(samples[entity_id]),
            len(histories[entity_id]),
        )
    for entity_id, history in histories.items():
        sampled = set(samples[entity_id])
        assert len(samples[entity_id]) == len(sampled) == min(500, len(history))
        assert sampled <= set(map(tuple, history))
        if len(history) > 1_000:
            first_half = set(map(tuple, history[: len(history) // 2]))
            assert 0.35 <= len(sampled & first_half) / 500 <= 0.65


def test_sampling_is_uniform_across_history_positions(spark):
    ratings = spark.range(20_000).selectExpr("id DIV 10 AS user_id", "id AS line_no")
    sampled = collect_rows(
        cap_interactions(ratings, Axis.USER, "line_no", 3).select("line_no")
    )
    position_counts = Counter(line_no % 10 for (line_no,) in sampled)
    assert all(520 <= position_counts[position] <= 680 for position in range(10))


def test_sample_depends_on_seed_but_not_partitioning(spark, odd_dir):
    ratings = Dataset(spark, odd_dir).ratings()
    sample = collect_rows(cap_interactions(ratings, Axis.USER, "line_no", 5))
    assert_same_rows(
        cap_interactions(ratings.repartition(7), Axis.USER, "line_no", 5), sample
    )
    assert set(
        collect_rows(cap_interactions(ratings, Axis.USER, "line_no", 5, seed=1))
    ) != set(sample)


def test_pair_with_many_distinct_ratings_is_numbered_across_tasks(spark, as_if_huge):
    n_rows = 3 * VALUES_PER_TASK
    ratings = spark.range(n_rows).selectExpr(
        "1L user_id", "if(id % 10 = 0, 8L, 7L) item_id", "double(2 * id DIV 3) rating"
    )
    rows_by_hash = {}
    for item in (7, 8):
        values = [
            float(2 * i // 3) for i in range(n_rows) if (i % 10 == 0) == (item == 8)
        ]
        for row_number, value in enumerate(values, 1):
            rows_by_hash[md5(f"42|1|{item}|{row_number}".encode()).digest()] = (
                1,
                item,
                value,
                1,
            )
    expected = [rows_by_hash[digest] for digest in sorted(rows_by_hash)[:500]]
    assert_same_rows(
        cap_rating_counts(pin(count_by_rating_value(ratings)), Axis.USER), expected
    )
