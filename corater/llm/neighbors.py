"""Approximate nearest neighbour search by cosine similarity, using multiprobe p-stable LSH.

Every vector is hashed to one bucket in each of a few tables, and is stored once, in a *shard* of
bounded size. A *directory*, partitioned into pages, maps each bucket to the shards that contain it.
A query with few probes looks them up there and is routed only to the matching shards; one with many
is sent to all shards. Instead of its probes, a query carries one threshold per table (``bars``),
from which a shard determines which of its buckets are probed. The shard merges the candidates from
all tables and computes each one's exact score once.

A first pass probes for very close neighbours. Its k-th result bounds the distance to the true
neighbours, and a second pass probes as many buckets as that distance requires, skipping candidates
already scored. A query that would need too many buckets, or that has found fewer than k vectors,
falls back to a full scan of all shards.

Queries are processed in batches, so disk usage stays close to the index size for any query count.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corater.functions.numbers import is_finite
from corater.llm.columns import apply_kernel_with_setup
from corater.llm.ragged import Ragged
from corater.llm.stable_hashing import HashTables, Postings
from corater.llm.stored_groups import StoredGroups
from corater.operators.ranking import top_k_per_group
from corater.operators.skew import Stripes, hash_salt, estimate_task_count
from corater.workspace import (
    pin,
    materialize_in_batches,
    prompt_shuffle_cleanup,
    release_materialized,
)

# Target recall, high enough that even a small set of queries achieves a measured recall of 90%.
RECALL = 0.98

VECTORS_PER_SHARD = 8_192
ENTRIES_PER_PAGE = 32_768

# Vectors that share a bucket in the first table are co-located, up to this fraction of a shard.
HOME_SHARE = 1 / 8

# The first pass looks for neighbours with at least this cosine similarity.
CLOSE_COSINE = 0.85

# Query batch size. Even when replicated to every shard, a batch takes half the space of the index.
QUERIES_PER_WAVE = 4_096

# Number of queries whose candidate masks are computed together within a shard.
QUERIES_AT_ONCE = 128

# A query with more probes per shard than this would hit most shards, so it skips the directory.
PROBES_PER_SHARD = 1

_PLAN = {"bars": "array<double>", "probes": "array<bigint>"}
_ROUTES = "asker bigint, shard bigint"
_HITS = "query_id bigint, vec_id bigint, score double, n_measured bigint"


@dataclass(frozen=True)
class CosineIndex:
    """An LSH index for top-``k`` cosine similarity search.

    ``shards`` holds each ``vec_id`` with its ``vector`` and ``buckets``. ``directory`` holds the
    distinct (``shard``, ``bucket``) pairs.
    """

    shards: StoredGroups
    directory: StoredGroups
    k: int
    hashing: HashTables

    @classmethod
    def build(
        cls,
        embeddings: DataFrame,
        k: int,
        tables: int | None = None,
        bucket_rows: int = 128,
        seed: int = 42,
    ) -> "CosineIndex":
        """Index the rows from ``select_valid_vectors``; by default ``tables`` scales with the input.

        Ties are broken by the smaller id, so only the ``k`` + 1 smallest ids of identical vectors
        are indexed: the others could never be returned.
        """
        vectors = select_valid_vectors(embeddings).distinct()
        hashing = HashTables.sized_for(embeddings.count(), tables, bucket_rows, seed)
        buckets = apply_kernel_with_setup(
            F.col("vector"), lambda: _VectorHasher(hashing), "array<bigint>"
        )
        ranked = top_k_per_group(vectors, ["vector"], ["vec_id"], k + 1)
        with prompt_shuffle_cleanup(embeddings.sparkSession):
            hashed_vectors = pin(
                ranked.select("vec_id", "vector", buckets.alias("buckets"))
            )
            size = hashed_vectors.count()
            shards = _shard_vectors(hashed_vectors, size)
            release_materialized(hashed_vectors)
            return cls(
                shards,
                _build_bucket_directory(shards, size * hashing.tables),
                k,
                hashing,
            )

    def search(self, queries: DataFrame, recall: float = RECALL) -> DataFrame:
        """Return each query's nearest neighbours: ``query_id``, ``rank``, ``vec_id`` and ``score``.

        ``queries`` has the same columns as the embeddings. The score is the cosine similarity in
        double precision. Each true neighbour is found with a probability of about ``recall`` or
        more, and a ``recall`` of 1 runs an exhaustive search. Only vectors of the same dimension
        are compared, and duplicate ids count once, with their best score. A query never matches
        its own id, so it returns no rows if there is no other vector.
        """
        return self._in_waves(queries, recall, self._best)

    def measure_recall(self, queries: DataFrame, recall: float = RECALL) -> float:
        """Return the fraction of true neighbours that ``search`` finds, or 1 if there are none."""
        ground_truth = pin(self.search(queries, 1.0))
        missed = ground_truth.join(
            self.search(queries, recall), ["query_id", "vec_id"], "left_anti"
        )
        return 1 - missed.count() / max(ground_truth.count(), 1)

    def measure_work(self, queries: DataFrame, recall: float = RECALL) -> int:
        """Count the similarities that ``search`` computes; at most queries times vectors."""
        total_scored = F.sum("n_measured").alias("n_measured")
        batch_totals = self._in_waves(
            queries, recall, lambda hits: hits.agg(total_scored)
        )
        return batch_totals.agg(total_scored).first()[0] or 0

    def _in_waves(
        self,
        queries: DataFrame,
        recall: float,
        finalize: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Search in batches keyed by query id, applying ``finalize`` to each batch's hits."""
        prepared_queries = _prepare_queries(queries)
        n_batches = max(math.ceil(prepared_queries.count() / QUERIES_PER_WAVE), 1)

        def search_batch(batch_index: int) -> DataFrame:
            batch = prepared_queries.filter(
                hash_salt(F.lit(n_batches), "query_id") == batch_index
            )
            return finalize(self._hits(batch, recall))

        results = materialize_in_batches(queries.sparkSession, n_batches, search_batch)
        release_materialized(prepared_queries)
        return results

    def _hits(self, queries: DataFrame, recall: float) -> DataFrame:
        """Return each query's top hits from every shard it is routed to in either pass."""
        initial_cosine = CLOSE_COSINE if recall < 1 else -1.0
        none_seen = F.array_repeat(F.lit(math.inf), self.hashing.tables)
        first_plans = self._planned(
            queries.withColumns({"cosine": F.lit(initial_cosine), "seen": none_seen}),
            recall,
        )
        first_hits = pin(self._reranked(first_plans))
        if recall >= 1:
            return first_hits
        kth_scores = (
            self._best(first_hits)
            .filter(F.col("rank") == self.k)
            .select("query_id", "score")
        )
        # A query that has already scanned every shard in full needs no second pass.
        second_pass_queries = (
            first_plans.filter(F.col("bars")[0] > -math.inf)
            .join(kth_scores, "query_id", "left")
            .withColumns(
                {"cosine": F.coalesce("score", F.lit(-1.0)), "seen": F.col("bars")}
            )
            .filter(F.col("cosine") < CLOSE_COSINE)
        )
        return first_hits.union(
            self._reranked(self._planned(second_pass_queries, recall))
        )

    def _planned(self, queries: DataFrame, recall: float) -> DataFrame:
        """Materialize the queries with the thresholds (``bars``) for their ``cosine``, and ``probes``.

        ``probes`` is null if there are too many. ``seen`` holds the previous pass's thresholds.
        """
        hashing = self.hashing
        max_probes = PROBES_PER_SHARD * self.shards.count
        queries = queries.select("asker", "query_id", "vector", "cosine", "seen")
        schema = queries.withColumns(
            {name: F.lit(None).cast(_PLAN[name]) for name in _PLAN}
        ).schema
        repartitioned = queries.repartition(
            estimate_task_count(queries.sparkSession), "asker"
        )
        return pin(
            repartitioned.mapInArrow(
                lambda batches: _plan_probes(batches, hashing, max_probes, recall),
                schema,
            )
        )

    def _requests(self, plans: DataFrame) -> DataFrame:
        """Fan out each planned query to one row per ``shard`` that it has to search."""
        all_shards = F.expr(f"explode(sequence(0L, {self.shards.count - 1}L))")
        all_shard_requests = (
            plans.filter("probes IS NULL")
            .drop("probes")
            .withColumn("shard", all_shards)
        )
        probes = plans.select("asker", F.explode("probes").alias("bucket"))
        if probes.isEmpty():
            return all_shard_requests
        paged_probes = probes.withColumn(
            "page", F.pmod("bucket", F.lit(self.directory.count))
        )
        routes = pin(
            self.directory.serve(paged_probes, _lookup_shards, _ROUTES).distinct()
        )
        return all_shard_requests.unionByName(
            plans.drop("probes").join(routes.hint("merge"), "asker")
        )

    def _reranked(self, plans: DataFrame) -> DataFrame:
        hashing, k = self.hashing, self.k
        return self.shards.serve(
            self._requests(plans),
            lambda requests, shard: _rerank(requests, shard, hashing, k),
            _HITS,
        )

    def _best(self, candidates: DataFrame) -> DataFrame:
        deduplicated = candidates.groupBy("query_id", "vec_id").agg(
            F.max("score").alias("score")
        )
        top_k = top_k_per_group(
            deduplicated, ["query_id"], [F.desc("score"), "vec_id"], self.k
        )
        return top_k.select("query_id", "rank", "vec_id", "score")


def select_valid_vectors(embeddings: DataFrame) -> DataFrame:
    """Select ``vec_id`` and ``vector`` from rows with an id and a finite, non-zero ``embedding``."""
    is_valid = F.forall("embedding", is_finite) & F.exists(
        "embedding", lambda value: value != 0
    )
    return embeddings.filter(F.col("vec_id").isNotNull() & is_valid).select(
        F.col("vec_id").cast("bigint"), F.col("embedding").alias("vector")
    )


class _VectorHasher:
    """Hashes each vector in a batch to one bucket per table."""

    def __init__(self, hashing: HashTables):
        self._tables = hashing.tables
        self._drawn = cache(hashing.drawn)

    def __call__(self, batch: pa.Array) -> pa.Array:
        vectors = Ragged.from_lists(batch)
        buckets = np.empty((len(batch), self._tables), np.int64)
        for dim, rows, unit_vectors in _unit_vectors_by_dimension(vectors):
            buckets[rows] = self._drawn(dim).buckets(unit_vectors)
        return Ragged(
            buckets.ravel(), np.arange(len(batch) + 1) * self._tables
        ).to_lists()


def _shard_vectors(hashed_vectors: DataFrame, size: int) -> StoredGroups:
    """Partition vectors into shards by their first bucket, so similar ones are mostly co-located."""
    keyed = hashed_vectors.withColumn("home", F.col("buckets")[0])
    stripes = Stripes.find(keyed, ["home"], math.ceil(HOME_SHARE * VECTORS_PER_SHARD))
    keyed = stripes.assign(keyed, "part", "vec_id", "vector")
    n_shards = math.ceil(size / VECTORS_PER_SHARD)
    return StoredGroups.deal(keyed, "shard", F.xxhash64("home", "part"), n_shards)


def _build_bucket_directory(shards: StoredGroups, entries: int) -> StoredGroups:
    shard_buckets = shards.rows.select(
        "shard", F.explode("buckets").alias("bucket")
    ).distinct()
    n_pages = math.ceil(entries / ENTRIES_PER_PAGE)
    return StoredGroups.deal(shard_buckets, "page", F.col("bucket"), n_pages)


def _prepare_queries(queries: DataFrame) -> DataFrame:
    """Materialize the distinct valid queries with a surrogate key (``asker``), as ids may repeat."""
    distinct_queries = (
        select_valid_vectors(queries).withColumnRenamed("vec_id", "query_id").distinct()
    )
    return pin(distinct_queries.withColumn("asker", F.monotonically_increasing_id()))


def _plan_probes(
    batches: Iterator[pa.RecordBatch],
    hashing: HashTables,
    max_probes: int,
    recall: float,
) -> Iterator[pa.RecordBatch]:
    """Add each query's thresholds, and its probes unless there are more than ``max_probes``."""
    get_hash_functions = cache(hashing.drawn)
    for batch in batches:
        cosines = np.asarray(batch["cosine"])
        bars = [None] * len(batch)
        probe_lists = [None] * len(batch)
        for dim, rows, unit_vectors in _unit_vectors_by_dimension(
            Ragged.from_lists(batch["vector"])
        ):
            for row, unit_vector in zip(rows, unit_vectors):
                probes, bars[row] = get_hash_functions(dim).probes_and_bars(
                    unit_vector, cosines[row], recall
                )
                if probes is not None and len(probes) <= max_probes:
                    probe_lists[row] = probes
        plan_columns = pa.array(bars, pa.list_(pa.float64())), pa.array(
            probe_lists, pa.list_(pa.int64())
        )
        yield pa.record_batch(
            [*batch.columns, *plan_columns], [*batch.schema.names, *_PLAN]
        )


def _lookup_shards(probes: pa.Table, page: pa.Table) -> pa.Table:
    """Look up the shards that contain each query's probed buckets in one directory page."""
    page = page.sort_by("bucket")
    buckets = np.asarray(page["bucket"])
    probed_buckets = np.asarray(probes["bucket"])
    matches = Ragged.ranges(
        *(np.searchsorted(buckets, probed_buckets, side) for side in ("left", "right"))
    )
    query_keys = np.asarray(probes["asker"])
    shards = np.asarray(page["shard"])
    return pa.table(
        {"asker": query_keys[matches.owners()], "shard": shards[matches.values]}
    )


def _rerank(
    requests: pa.Table, shard: pa.Table, hashing: HashTables, k: int
) -> pa.Table:
    """Score each request's merged candidates in one shard, and keep the top ``k`` distinct ids.

    ``n_measured`` holds the number of vectors scored on a request's top hit, and 0 on the rest.
    """
    ids = np.asarray(shard["vec_id"])
    query_ids = np.asarray(requests["query_id"])
    cosines = np.asarray(requests["cosine"])
    buckets, bars, seen = (
        Ragged.from_lists(lists).values.reshape(-1, hashing.tables)
        for lists in (shard["buckets"], requests["bars"], requests["seen"])
    )
    vectors_by_dim = {
        dim: group
        for dim, *group in _unit_vectors_by_dimension(
            Ragged.from_lists(shard["vector"])
        )
    }
    hits = [(ids[:0], ids[:0], np.zeros(0), ids[:0])]
    for dim, query_rows, queries in _unit_vectors_by_dimension(
        Ragged.from_lists(requests["vector"])
    ):
        if dim not in vectors_by_dim:
            continue
        rows, unit_vectors = vectors_by_dim[dim]
        vec_ids = ids[rows]
        postings = Postings(hashing.drawn(dim), unit_vectors, buckets[rows])
        masks = _iter_candidate_masks(
            postings, queries, cosines[query_rows], bars[query_rows], seen[query_rows]
        )
        for query_id, query, is_candidate in zip(query_ids[query_rows], queries, masks):
            candidates = np.flatnonzero(is_candidate & (vec_ids != query_id))
            # Unlike a matrix product, einsum gives identical vectors bit-identical scores.
            scores = np.einsum("ij,j->i", unit_vectors.take(candidates, 0), query).clip(
                -1, 1
            )
            top_k = _top_k_distinct(vec_ids[candidates], scores, k)
            hit_query_ids = np.full(len(top_k), query_id)
            n_scored = len(candidates) * (top_k == top_k[:1])
            hits.append(
                (hit_query_ids, vec_ids[candidates[top_k]], scores[top_k], n_scored)
            )
    columns = list(map(np.concatenate, zip(*hits)))
    return pa.table(columns, ["query_id", "vec_id", "score", "n_measured"])


def _iter_candidate_masks(
    postings: Postings,
    queries: np.ndarray,
    cosines: np.ndarray,
    bars: np.ndarray,
    seen: np.ndarray,
) -> Iterator[np.ndarray]:
    """Yield, for each query, a mask of the vectors probed in this pass but not the previous one."""
    for start in range(0, len(queries), QUERIES_AT_ONCE):
        chunk = slice(start, start + QUERIES_AT_ONCE)
        first_pass_cosines = np.full_like(cosines[chunk], CLOSE_COSINE)
        already_probed = postings.probed(
            queries[chunk], first_pass_cosines, seen[chunk]
        )
        yield from postings.probed(
            queries[chunk], cosines[chunk], bars[chunk]
        ) & ~already_probed


def _top_k_distinct(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the top ``k`` distinct ids, sorting only as many scores as needed."""
    limit = 4 * k
    while True:
        threshold = (
            np.partition(scores, -limit)[-limit] if limit < len(scores) else -np.inf
        )
        indices = np.flatnonzero(scores >= threshold)
        indices = indices[np.lexsort((ids[indices], -scores[indices]))]
        first_occurrences = np.sort(np.unique(ids[indices], return_index=True)[1])
        if len(first_occurrences) >= k or limit >= len(scores):
            return indices[first_occurrences[:k]]
        limit *= 4


def _unit_vectors_by_dimension(
    vectors: Ragged,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Group vectors by dimension, yielding the dimension, row indices and L2-normalized matrix."""
    for dim in np.unique(vectors.lengths).tolist():
        rows = np.flatnonzero(vectors.lengths == dim)
        matrix = vectors.take(rows).values.reshape(-1, dim).astype(np.float64)
        # Scaling by a power of two is exact, and keeps the squares from overflowing or underflowing.
        matrix = np.ldexp(
            matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1]
        )
        yield dim, rows, matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
