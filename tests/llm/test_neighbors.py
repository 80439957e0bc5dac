"""Test that multi-probe LSH search has high recall and returns exact cosine similarities."""

import math
from collections import defaultdict

import numpy as np
import pytest

from corater.llm import neighbors, reports, stored_groups
from corater.llm.neighbors import CosineIndex
from corater.llm.stable_hashing import HashTables, Postings
from corater.operators.sizing import estimate_decoded_bytes
from corater.sources.literals import create_literal_table
from tests.llm.corpus import run_concurrently, with_conflicting_columns
from tests.support import assert_same_rows, collect_rows, query_duckdb

SCHEMA = "vec_id bigint, embedding array<double>"


def validate_and_compute_recall(results, vectors, query_ids, k):
    """Validate the ranks, length and scores of each query's neighbor list, and return recall@k."""
    ids = np.array(list(vectors))
    unit_vectors = np.array(list(vectors.values()))
    unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
    neighbors_by_query, hits = defaultdict(list), []
    for query_id, rank, neighbor_id, score in sorted(results):
        neighbors_by_query[query_id].append((-score, neighbor_id))
        assert rank == len(neighbors_by_query[query_id])
    assert set(neighbors_by_query) == set(query_ids)
    for query_id, entries in neighbors_by_query.items():
        cosines = dict(
            zip(ids, (unit_vectors * unit_vectors[ids == query_id]).sum(axis=1))
        )
        del cosines[query_id]
        assert entries == sorted(set(entries)) and len(entries) == k
        assert all(
            -score == pytest.approx(cosines[neighbor_id], abs=1e-12)
            for score, neighbor_id in entries
        )
        true_neighbors = sorted(
            cosines, key=lambda neighbor_id: (-cosines[neighbor_id], neighbor_id)
        )[:k]
        hits += [neighbor_id in true_neighbors for _, neighbor_id in entries]
    return np.mean(hits)


def test_probes_are_ordered_by_hit_probability_and_reach_target_recall():
    rng = np.random.default_rng(1)
    projections = HashTables(tables=4, functions=14, seed=1).drawn(96)
    query, *non_neighbors = rng.normal(size=(4_001, 96))
    query /= np.linalg.norm(query)
    non_neighbors -= np.outer(non_neighbors @ query, query)
    non_neighbors /= np.linalg.norm(non_neighbors, axis=1, keepdims=True)
    neighbor_buckets = projections.buckets(0.8 * query + 0.6 * non_neighbors)
    probes = projections.probes(query, 0.8, 0.9)
    assert np.isin(neighbor_buckets, probes).any(axis=1).mean() == pytest.approx(
        0.9, abs=0.03
    )
    assert np.isin(projections.buckets(non_neighbors), probes).any(axis=1).mean() < 0.2
    hit_rates = [
        np.isin(neighbor_buckets, chunk).mean() for chunk in np.array_split(probes, 4)
    ]
    assert hit_rates == sorted(hit_rates, reverse=True)
    assert HashTables(1, 60, 1).drawn(96).probes(query, 0.1, 0.9) is None


@pytest.mark.parametrize("rows", [20_000_000, 1_000_000_000])
def test_large_index_of_uniform_vectors_avoids_full_scan(rows):
    cosines = np.linspace(1, -1, 20_001)
    density = (1 - cosines**2) ** ((64 - 3) / 2)
    fifth_nearest_cosine = cosines[
        np.searchsorted(np.cumsum(density) / density.sum(), 5 / rows)
    ]
    projections = HashTables.sized_for(rows, None, 128, 42).drawn(64)
    for query in np.random.default_rng(3).normal(size=(2, 64)):
        unit_query = query / np.linalg.norm(query)
        assert (
            projections.probes(unit_query, fifth_nearest_cosine, neighbors.RECALL)
            is not None
        )


@pytest.mark.usefixtures("as_if_huge")
def test_searches_large_duplicate_and_near_duplicate_clusters_in_tiles(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbors, "VECTORS_PER_SHARD", 150)
    monkeypatch.setattr(neighbors, "ENTRIES_PER_PAGE", 1_000)
    monkeypatch.setattr(stored_groups, "REQUESTS_PER_TILE", 40)
    rng = np.random.default_rng(2)
    base_vectors = rng.normal(size=(600, 12))
    near_duplicates = base_vectors[1] + 0.01 * rng.normal(size=(400, 12))
    vectors = dict(
        enumerate(
            rng.permutation(
                [*base_vectors, *near_duplicates, *[base_vectors[0]] * 500]
            ).tolist()
        )
    )
    vectors_df = create_literal_table(spark, vectors.items(), SCHEMA)
    index = CosineIndex.build(vectors_df, k=3, bucket_rows=16)
    queries_df = vectors_df.filter("vec_id % 20 = 0")
    results = run_concurrently(
        probed=lambda: collect_rows(index.search(queries_df)),
        exact=lambda: collect_rows(index.search(queries_df, recall=1)),
        measured=lambda: index.measure_recall(queries_df),
    )
    query_ids = range(0, 1_500, 20)
    assert validate_and_compute_recall(results["exact"], vectors, query_ids, 3) == 1
    assert validate_and_compute_recall(
        results["probed"], vectors, query_ids, 3
    ) == pytest.approx(results["measured"])
    assert results["measured"] >= 0.9


def brute_force_candidates(unit_vectors, hash_tables, query_id, k):
    """Return the indices of rows in any bucket probed by either pass, excluding the query."""
    projections = hash_tables.drawn(unit_vectors.shape[1])
    cosines = unit_vectors @ unit_vectors[query_id]
    buckets = projections.buckets(unit_vectors)

    def find_candidates(cosine):
        if cosine <= 0:
            return set(range(len(unit_vectors))) - {query_id}
        probes = projections.probes(unit_vectors[query_id], cosine, neighbors.RECALL)
        return set(np.flatnonzero(np.isin(buckets, probes).any(axis=1))) - {query_id}

    first_pass = find_candidates(neighbors.CLOSE_COSINE)
    kth_cosine = sorted([-1.0] * k + [cosines[row] for row in first_pass])[-k]
    return (
        first_pass
        if kth_cosine >= neighbors.CLOSE_COSINE
        else first_pass | find_candidates(kth_cosine)
    )


def test_scores_each_candidate_once_across_tables_and_passes(spark, monkeypatch):
    monkeypatch.setattr(neighbors, "VECTORS_PER_SHARD", 400)
    monkeypatch.setattr(neighbors, "ENTRIES_PER_PAGE", 2_400)
    rng = np.random.default_rng(4)
    clusters = rng.normal(size=(30, 24)).repeat(20, 0) + 0.1 * rng.normal(
        size=(600, 24)
    )
    vectors = rng.permutation([*clusters, *rng.normal(size=(600, 24))])
    vectors_df = create_literal_table(spark, enumerate(vectors.tolist()), SCHEMA)
    index = CosineIndex.build(vectors_df, k=3, bucket_rows=8)
    query_ids = range(0, 1_200, 30)
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    n_candidates = sum(
        len(brute_force_candidates(unit_vectors, index.hashing, query_id, 3))
        for query_id in query_ids
    )
    assert index.measure_work(vectors_df.filter("vec_id % 30 = 0")) == n_candidates
    assert n_candidates < 0.7 * len(query_ids) * len(vectors)
    assert index.shards.rows.count() == len(vectors)


@pytest.mark.parametrize("functions", [0, 3, 19])
def test_thresholds_select_exactly_the_probed_buckets(functions):
    unit_vectors = np.random.default_rng(5).normal(size=(3_000, 16))
    unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
    projections = HashTables(4, functions, 1).drawn(16)
    cosines = np.array([0.85, 0.6, 0.4, -1.0])
    buckets = projections.buckets(unit_vectors)
    probes, thresholds = zip(
        *(
            projections.probes_and_bars(*pair, 0.9)
            for pair in zip(unit_vectors, cosines)
        )
    )
    masks = Postings(projections, unit_vectors, buckets).probed(
        unit_vectors[:4], cosines, np.array(thresholds)
    )
    for query_probes, is_probed in zip(probes, masks, strict=True):
        assert (
            is_probed
            == (query_probes is None or np.isin(buckets, query_probes).any(axis=1))
        ).all()


def test_requests_are_smaller_than_index_and_routing_does_not_change_results(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbors, "VECTORS_PER_SHARD", 200)
    vectors = np.random.default_rng(6).normal(size=(600, 24))
    vectors_df = create_literal_table(spark, enumerate(vectors.tolist()), SCHEMA)
    index = CosineIndex.build(vectors_df, k=3, bucket_rows=4)
    queries_df = vectors_df.filter("vec_id % 5 = 0")
    request_bytes = []
    original_serve = stored_groups.StoredGroups.serve

    def spy_serve(groups, requests, *args):
        if groups is index.shards:
            request_bytes.append(estimate_decoded_bytes(requests))
        return original_serve(groups, requests, *args)

    monkeypatch.setattr(stored_groups.StoredGroups, "serve", spy_serve)
    single_batch_rows = collect_rows(index.search(queries_df))
    assert max(request_bytes) < estimate_decoded_bytes(index.shards.rows)
    monkeypatch.setattr(neighbors, "QUERIES_PER_WAVE", 60)
    monkeypatch.setattr(neighbors, "PROBES_PER_SHARD", 200)
    assert_same_rows(index.search(queries_df), single_batch_rows)
    assert len(request_bytes) == 6 and max(request_bytes[2:]) < 0.7 * max(
        request_bytes[:2]
    )


def test_handles_edge_case_rows_ties_and_conflicting_columns(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (2, [1e300, 0.0]),
        (3, [1e-300, 0.0]),
        (4, [-1.0, 0.0]),
    ]
    duplicate_or_mismatched_rows = [
        (5, [0.0, 1.0]),
        (5, [3.0, 4.0]),
        (1, [1.0, 0.0]),
        (6, [1.0, 2.0, 3.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    rows = [
        *valid_rows,
        *duplicate_or_mismatched_rows,
        *enumerate(invalid_vectors, 10),
        (None, [1.0, 0.0]),
    ]

    def search(rows):
        vectors_df = with_conflicting_columns(
            create_literal_table(spark, rows, SCHEMA), "score", "vector", "rank"
        )
        return collect_rows(
            CosineIndex.build(vectors_df, k=5).search(
                vectors_df.filter("vec_id NOT IN (2, 4, 5)")
            )
        )

    results = run_concurrently(odd=lambda: search(rows), empty=lambda: search([]))
    nearest_by_query = {1: [(2, 1.0), (3, 1.0)], 3: [(1, 1.0), (2, 1.0)]}
    expected = [
        (query_id, rank, *entry)
        for query_id, nearest in nearest_by_query.items()
        for rank, entry in enumerate([*nearest, (5, 0.6), (4, -1.0)], 1)
    ]
    assert_same_rows(results["odd"], expected)
    assert results["empty"] == []


def test_report_recall_is_at_least_90_percent(spark, medium_dir):
    vectors = dict(query_duckdb("SELECT vec_id, embedding FROM embeddings", medium_dir))
    results = collect_rows(reports.nearest_embeddings(spark, medium_dir))
    assert (
        validate_and_compute_recall(
            results, vectors, [vec_id for vec_id in vectors if vec_id % 50 == 0], 5
        )
        >= 0.9
    )
