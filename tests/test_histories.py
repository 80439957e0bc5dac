"""Test that history chunks are bounded in size and preserve the full histories and rating counts."""

import random

import pytest

from corater import Axis
from corater.operators.histories import (
    build_histories,
    build_history_chunks,
    merge_history_chunks,
    histories_to_rating_counts,
)
from corater.operators.matrix import count_by_rating_value
from corater.sources.literals import create_literal_table
from corater.workspace import pin
from tests.support import assert_same_rows

SIZE = 8


@pytest.fixture(scope="module")
def ratings(spark):
    rng = random.Random(9)
    rows = [
        (length, item, 4.0)
        for length in (1, SIZE, SIZE + 1, 200)
        for item in range(length)
    ]
    rows += [
        (user, 0, rng.choice([-0.0, 0.0, 2.5])) for user in range(60) for _ in range(3)
    ]
    rows += [(7, 7, i / 7) for i in range(30)]
    return create_literal_table(
        spark, rows, "user_id bigint, item_id bigint, rating double"
    )


@pytest.mark.parametrize("axis", Axis)
def test_chunks_are_full_and_merge_into_complete_history(ratings, as_if_huge, axis):
    chunks = pin(build_history_chunks(ratings, axis, SIZE))
    for row in chunks.collect():
        is_last = row.chunk == row.n_chunks - 1
        assert len(row.history) == SIZE or is_last and 0 < len(row.history) < SIZE
    assert_same_rows(merge_history_chunks(chunks, axis), build_histories(ratings, axis))
    assert_same_rows(
        histories_to_rating_counts(chunks, axis), count_by_rating_value(ratings)
    )


def test_merge_fails_on_missing_chunk(ratings):
    chunks = build_history_chunks(ratings, Axis.USER, SIZE).filter(
        "user_id <> 200 OR chunk < 24"
    )
    with pytest.raises(Exception, match="missing or repeated for 200"):
        merge_history_chunks(chunks, Axis.USER).collect()


def test_chunk_size_must_be_positive(ratings):
    with pytest.raises(ValueError, match="at least 1"):
        build_history_chunks(ratings, Axis.USER, 0)
