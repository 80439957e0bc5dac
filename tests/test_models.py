"""Test that trained models beat their baselines on later ratings and match direct solutions."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from corater.models.blend import fit_blend
from corater.models.cold_start import ColdStartModel
from corater.plans.common_sql import VALID_EVENTS, VALID_LOG
from corater.sources.dataset import Dataset
from tests.support import collect_rows, query_duckdb

TRAINING_SQL = (
    f"SELECT user_id, item_id, rating FROM {VALID_LOG} WHERE rating BETWEEN 1 AND 5"
)
TEST_SQL = f"SELECT event_id, user_id, item_id, rating FROM {VALID_EVENTS} WHERE rating BETWEEN 1 AND 5"


def rmse(errors):
    return np.sqrt(np.mean(np.square(errors)))


def test_cold_start_model_handles_high_cardinality_occupations(spark, odd_dir):
    users = spark.range(700).selectExpr(
        "id AS user_id", "30 age", "'F' gender", "'job' || id job"
    )
    raters = users.withColumnRenamed("job", "occupation")
    cells = users.selectExpr(
        "user_id", "1L item_id", "1L n", "if(user_id % 2 = 0, 2d, 4d) total"
    )
    films = Dataset(spark, odd_dir).table("films")
    predictions_df = ColdStartModel.fit(cells, raters, films).predict(
        cells, raters, films
    )
    ratings, predictions = np.array(
        collect_rows(predictions_df.select("total", "prediction"))
    ).T
    # Occupations whose hashes collide share a weight, so their prediction is their mean rating.
    for prediction in set(predictions):
        assert ratings[predictions == prediction].mean() == pytest.approx(
            prediction, abs=0.05
        )
    assert np.mean(np.abs(predictions - ratings) < 0.05) > 0.85


def get_rated_items(source, data_dir):
    items_by_user = defaultdict(set)
    for user, item in query_duckdb(f"SELECT user_id, item_id FROM {source}", data_dir):
        items_by_user[user].add(item)
    return items_by_user


def validate_and_count_hits(recommendations, data_dir):
    """Validate each user's list and return the hit counts of the model and a popularity baseline."""
    train_items = get_rated_items(VALID_LOG, data_dir)
    test_items = get_rated_items(VALID_EVENTS, data_dir)
    rater_counts = Counter(item for items in train_items.values() for item in items)
    items_by_popularity = sorted(
        rater_counts, key=lambda item: (-rater_counts[item], item)
    )
    user_lists, baseline_hits = defaultdict(list), 0
    for user, rank, item, score, is_hit in sorted(recommendations):
        user_lists[user].append((score, item))
        assert (
            rank == len(user_lists[user])
            and np.isfinite(score)
            and is_hit == (item in test_items[user])
        )
    for user, rated in train_items.items():
        unrated = [item for item in items_by_popularity if item not in rated]
        assert user_lists[user] == sorted(user_lists[user], reverse=True)
        recommended = {item for _, item in user_lists[user]}
        assert (
            len(user_lists[user])
            == len(recommended.intersection(unrated))
            == min(10, len(unrated))
        )
        baseline_hits += len(test_items[user].intersection(unrated[:10]))
    return sum(row[-1] for row in recommendations), baseline_hits


@pytest.mark.parametrize("second", ["0.7d", "0.3d * id + 0.1d"])
def test_blend_of_collinear_predictors_has_no_weights(spark, second):
    df = spark.range(50).selectExpr(
        "id * 1d AS x", f"{second} AS y", "id % 7 * 1d AS rating"
    )
    blend = fit_blend(df, ["x", "y"])
    assert (blend.n_rows, blend.weights, blend.rmse) == (50, {}, None)
