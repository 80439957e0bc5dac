"""Test that streaming jobs match batch results across micro-batches, failures and restarts."""

import os
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import numpy as np
import pytest

from corater.operators.matrix import Axis
from corater.operators.sampling import cap_interactions
from corater.operators.scoring import Evidence
from corater.plans.recommending import train_and_store_log_model
from corater.sources.dataset import Dataset
from corater.streaming import activity, ingest, results_sql, serving
from corater.streaming.clustering import stream_kmeans_job
from corater.streaming.runner import TriggerConfig
from tests import odd_tables
from tests.deliveries import write_feed_slice, stopped_before_finishing
from tests.support import assert_matches_sql, assert_same_rows, write_text

ONE_FILE_PER_BATCH = TriggerConfig(files_per_batch=1)


@pytest.fixture
def interrupted(spark, tmp_path):
    """Return a runner that streams three feed slices, failing once on the given table's write."""

    def run_with_failure(job, table, *inputs, **options):
        input_dir = tmp_path / "inbox"
        output_dir = str(tmp_path / "out")

        def run_job():
            return job(
                spark,
                *inputs,
                str(input_dir),
                output_dir,
                pace=ONE_FILE_PER_BATCH,
                **options,
            )

        write_feed_slice(input_dir, 2, 3)
        run_job()
        write_feed_slice(input_dir, 0, 3)
        write_feed_slice(input_dir, 1, 3)
        with stopped_before_finishing(table):
            run_job()
        return run_job()

    return run_with_failure


@pytest.fixture(scope="module")
def deployment(spark, odd_dir):
    dataset = Dataset(spark, odd_dir)
    return train_and_store_log_model(dataset), dataset.path("rating_log")


def test_late_events_update_daily_popular_items(interrupted, odd_dir):
    popular_items_df = interrupted(activity.stream_popular_items_job, "charts", n=2)
    expected_sql = f"SELECT * FROM ({results_sql.STREAM_POPULAR_ITEMS}) WHERE rank <= 2"
    assert_matches_sql(popular_items_df, expected_sql, odd_dir)


def test_streaming_samples_match_batch_samples(spark, interrupted, odd_dir):
    samples_df = interrupted(activity.stream_capped_histories_job, "samples", size=6)
    batch_df = cap_interactions(
        Dataset(spark, odd_dir).events(), Axis.USER, "event_id", 6
    )
    assert_same_rows(samples_df, batch_df.select(*samples_df.columns))


@pytest.mark.usefixtures("as_if_huge")
def test_item_similarity_pairs_ratings_across_batches(interrupted, odd_dir):
    similarities_df = interrupted(serving.stream_item_similarity_job, "similarities")
    assert_matches_sql(similarities_df, results_sql.STREAM_ITEM_SIMILARITY, odd_dir)


def test_recommendations_use_full_user_history(interrupted, deployment, odd_dir):
    recommendations_df = interrupted(
        serving.stream_recommendations_job, "recommendations", *deployment
    )
    assert_matches_sql(recommendations_df, results_sql.STREAM_RECOMMENDATIONS, odd_dir)


def test_recommendations_are_deleted_when_user_has_rated_all_items(
    spark, deployment, tmp_path
):
    arrival_time = odd_tables.build()["rating_feed"][0][-1]
    events = [
        (event_id, 999, item_id, 3.0, 0, arrival_time)
        for event_id, item_id in enumerate(odd_tables.ITEM_IDS)
    ]
    row_counts = []
    for name, rows in (("first", events[:1]), ("rest", events[1:])):
        odd_tables.write_table(
            tmp_path / "inbox" / f"{name}.parquet", "rating_feed", rows
        )
        job_dirs = str(tmp_path / "inbox"), str(tmp_path / "out")
        row_counts.append(
            serving.stream_recommendations_job(spark, *deployment, *job_dirs).count()
        )
    assert row_counts == [10, 0]


def test_daily_errors_accumulate_and_evidence_lists_are_built_once_per_run(
    interrupted, deployment, odd_dir, monkeypatch
):
    cache_hits, original_lists = [], Evidence.lists

    def spy_lists(evidence):
        cache_hits.append(evidence.stored_lists is not None)
        return original_lists(evidence)

    monkeypatch.setattr(Evidence, "lists", spy_lists)
    daily_errors_df = interrupted(
        serving.stream_prediction_error_job, "errors", *deployment
    )
    assert_matches_sql(daily_errors_df, results_sql.STREAM_PREDICTION_ERROR, odd_dir)
    assert cache_hits == [False, True, False, True, False, True, True]


def test_text_files_are_ingested_exactly_once(spark, tmp_path):
    input_dir = tmp_path / "inbox"

    def run_job():
        return ingest.stream_ingest_ratings_job(
            spark, str(input_dir), str(tmp_path / "out")
        )

    # The ratings and malformed lines are synthetic.
    write_text(
        input_dir / "one.tsv", ["1\t2\t3\t40", "1\t2\t3\t40", "", "1\t2\tNaN\t50"]
    )
    run_job()
    write_text(input_dir / "two +2.tsv", ["07\t2\t1.5\t9\r"])
    write_text(input_dir / "three.tsv", ["user item rating time"])
    with stopped_before_finishing("ratings"):
        run_job()
    assert_same_rows(
        run_job(),
        [
            ("one.tsv", 2, 2, 6.0, 40),
            ("two +2.tsv", 1, 0, 1.5, 9),
            ("three.tsv", 0, 1, None, None),
        ],
    )


def test_stream_with_processing_time_trigger_runs_until_stopped(
    spark, odd_dir, tmp_path
):
    input_dir = tmp_path / "inbox"
    output_dir = str(tmp_path / "out")
    write_feed_slice(input_dir, 0, 2)
    with ThreadPoolExecutor(1) as pool:
        job = ingest.stream_deduplicate_feed_job
        future = pool.submit(
            job, spark, str(input_dir), output_dir, TriggerConfig("100 milliseconds")
        )
        while not spark.streams.active and not future.done():
            time.sleep(0.1)
        for query in spark.streams.active:
            try:
                query.processAllAvailable()
                Path(write_feed_slice(tmp_path, 1, 2)).rename(
                    input_dir / "later.parquet"
                )
                query.processAllAvailable()
                assert not future.done()
            finally:
                query.stop()
    assert_matches_sql(future.result(), results_sql.STREAM_DEDUPLICATE_FEED, odd_dir)


def run_streaming_kmeans(spark, tmp_path, batches, half_life):
    """Return the two cluster centers and their weights after each batch of 1-D points."""
    for batch_id, points in enumerate(batches):
        write_text(
            tmp_path / "inbox" / f"delivery={batch_id}" / "points.txt", map(str, points)
        )
        job_dirs = str(tmp_path / "inbox"), str(tmp_path / "out")
        history_df = stream_kmeans_job(
            spark, *job_dirs, k=2, half_life=half_life, dimension=1
        )
    states = [[] for _ in batches]
    for row in history_df.orderBy("center").collect():
        states[row.delivery].append((row.center[0], row.weight))
    return states


def test_kmeans_centers_are_independent_of_file_splits_and_arrival_order(
    spark, tmp_path
):
    def compute_centers(name, files, trigger):
        for file_index, (delivery_id, points) in enumerate(files):
            path = tmp_path / name / f"delivery={delivery_id}" / f"{file_index}.txt"
            os.utime(
                write_text(path, map(str, points)), (time.time() + file_index - 99,) * 2
            )
        job_dirs = str(tmp_path / name), str(tmp_path / f"{name}-out")
        return stream_kmeans_job(
            spark, *job_dirs, k=2, half_life=1, dimension=1, pace=trigger
        )

    unsplit_df = compute_centers(
        "whole", [(1, [0, 2, 100, 102]), (3, [4, 4, 4])], TriggerConfig()
    )
    split_df = compute_centers(
        "cut", [(1, [0, 2]), (3, [4]), (1, [100, 102]), (3, [4, 4])], ONE_FILE_PER_BATCH
    )
    assert_same_rows(split_df, unsplit_df)
    assert_same_rows(
        unsplit_df.filter("delivery = 3").select("weight"), [(4.0,), (1.0,)]
    )


def test_kmeans_centers_are_exponentially_weighted_means(spark, tmp_path):
    states = run_streaming_kmeans(
        spark, tmp_path, [["broken"], [0, 2, 100, 102], [4, 4, 4]], half_life=1
    )
    assert states[0] == []
    assert np.allclose(states[1], [(1, 2), (101, 2)])
    assert np.allclose(states[2], [((1 * 1 + 3 * 4) / 4, 4), (101, 1)])


def test_kmeans_reinitializes_missing_and_stale_centers(spark, tmp_path):
    states = run_streaming_kmeans(
        spark, tmp_path, [[5, 5], [5, 900], [5], [5, 5, 50]], half_life=0.05
    )
    centers = [[center for center, _ in state] for state in states]
    assert centers == [[5, 5], [5, 900], [5, 900], [5, 50]]
