"""Test that KeyFilter keeps most non-matching rows out of the shuffle, with no false negatives."""

import pytest

from corater.operators import key_filter
from corater.operators.key_filter import KeyFilter
from corater.plans import erasure
from tests.support import assert_same_rows, collect_rows


@pytest.mark.parametrize("words, most", [(1, 5_000), (500, 600)])
def test_no_false_negatives_and_few_false_positives_until_saturated(
    spark, monkeypatch, words, most
):
    monkeypatch.setattr(key_filter, "WORDS", words)
    id_filter = KeyFilter.of(spark.range(-2_500, 2_500, 10), ["id"])
    passes_by_id = dict(
        collect_rows(id_filter.mark(spark.range(-2_500, 2_500), ["id"], "passes"))
    )
    assert len(passes_by_id) == 5_000 and all(
        passes_by_id[key] for key in range(-2_500, 2_500, 10)
    )
    assert sum(passes_by_id.values()) <= most


def test_erasure_shuffles_only_affected_pairs(spark, tmp_path, monkeypatch):
    id_columns = "id AS line_no", "id DIV 8 AS user_id", "id DIV 4 + id % 8 AS item_id"
    log = spark.range(800).selectExpr(
        *id_columns, "double(id % 5 + 1) AS rating", "id AS ts"
    )
    log_path, users_path, store_path = (
        str(tmp_path / name) for name in ("log.parquet", "users", "store")
    )
    log.write.parquet(log_path)
    log.filter("user_id = 50").select("user_id").write.parquet(users_path)
    assert erasure.store_log_job(spark, log_path, store_path).count() > 1_000
    shuffled_counts = {}
    original_write = erasure.LogStore.write

    def spy_write(log_store, folder, table, df, *args):
        shuffled_counts[table] = df.count()
        original_write(log_store, folder, table, df, *args)

    monkeypatch.setattr(erasure.LogStore, "write", spy_write)
    assert erasure.erase_users_job(spark, store_path, users_path).count() == 28
    assert shuffled_counts["similarities"] <= 28
    expected = erasure._compute_item_similarities(log.filter("user_id != 50"))
    assert_same_rows(erasure.LogStore(spark, store_path).read("similarities"), expected)
