"""Multi-probe p-stable LSH for unit vectors (Datar et al., 2004), probing likely buckets first."""

import math
from dataclasses import dataclass

import numpy as np

from corater.llm.ragged import splitmix64

# The width of a slot, in standard deviations of a unit vector's projection.
SLOT_WIDTH = 3.0

# The probability that two orthogonal unit vectors fall into the same slot of that width.
RANDOM_COLLISION_PROBABILITY = 0.63

# Above this row count, the number of tables grows as a power of the row count. This keeps the
# probes needed per query and table roughly constant, even if the vectors are not clustered.
MIN_TABLES = 4
ROWS_FOR_MIN_TABLES = 2_000_000
TABLE_GROWTH_EXPONENT = 0.45

# Per-table probe limits, tried in order for each query.
PROBE_BUDGETS = (64, 512, 4_096, 32_768)

# Thresholds are set this far below the last probe's log-probability to allow for rounding error.
THRESHOLD_MARGIN = 1e-9


@dataclass(frozen=True)
class HashTables:
    """LSH parameters: ``tables`` hash tables, each keyed by ``functions`` Gaussian projections."""

    tables: int
    functions: int
    seed: int

    @classmethod
    def sized_for(
        cls, n_rows: int, tables: int | None, bucket_size: int, seed: int
    ) -> "HashTables":
        """Size the tables so that a vector collides with about ``bucket_size`` unrelated ones."""
        functions = math.log(max(n_rows / bucket_size, 1)) / -math.log(
            RANDOM_COLLISION_PROBABILITY
        )
        default_tables = (
            MIN_TABLES * max(n_rows / ROWS_FOR_MIN_TABLES, 1) ** TABLE_GROWTH_EXPONENT
        )
        return cls(tables or math.ceil(default_tables), math.ceil(functions), seed)

    def drawn(self, dim: int) -> "Projections":
        """Generate hash functions for ``dim``-dimensional vectors, identically in every task."""
        rng = np.random.default_rng([self.seed, dim])
        shape = (self.tables, self.functions)
        return Projections(
            rng.standard_normal((dim, *shape)) / SLOT_WIDTH,
            rng.random(shape),
            rng.integers(-(2**63), 2**63, shape),
            rng.integers(-(2**63), 2**63, self.tables),
        )


@dataclass(frozen=True)
class Projections:
    """Random projections for hashing unit vectors.

    ``directions`` and ``offsets`` map vectors to slots; ``factors`` and ``salts`` combine the
    slots into bucket keys.
    """

    directions: np.ndarray
    offsets: np.ndarray
    factors: np.ndarray
    salts: np.ndarray

    def slots(self, vectors: np.ndarray) -> np.ndarray:
        """Return each unit vector's slot for every table and hash function."""
        return np.floor(
            np.tensordot(vectors, self.directions, 1) + self.offsets
        ).astype(np.int64)

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return each unit vector's bucket in every table."""
        return _bucket((self.slots(vectors) * self.factors).sum(axis=-1) + self.salts)

    def slot_chances(
        self, queries: np.ndarray, cosines: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a neighbour's three most likely slots and their probabilities.

        Results are per query, table and hash function. A neighbour's projection is normally
        distributed around the query's projection multiplied by their cosine similarity.
        """
        cosines = cosines[:, None, None, None]
        projected = np.tensordot(queries, self.directions, 1)[..., None]
        means = cosines * projected + self.offsets[..., None]
        stddevs = np.sqrt(np.maximum(1 - cosines**2, 1e-9)) / SLOT_WIDTH
        edges = np.floor(means) + np.arange(-1, 3)
        return edges[..., :-1].astype(np.int64), np.diff(
            _normal_cdf((edges - means) / stddevs)
        )

    def probes(
        self, query: np.ndarray, cosine: float, recall: float
    ) -> np.ndarray | None:
        """Return the most likely buckets of a neighbour at ``cosine``, enough to reach ``recall``.

        Returns ``None`` if even the largest probe budget cannot reach ``recall``.
        """
        return self.probes_and_bars(query, cosine, recall)[0]

    def probes_and_bars(
        self, query: np.ndarray, cosine: float, recall: float
    ) -> tuple[np.ndarray | None, np.ndarray]:
        """Return the ``probes`` and per-table log-probability thresholds that only they meet.

        The query and its thresholds identify the probes, however many there are. If there are no
        probes, as when ``cosine`` is not positive, every bucket meets the thresholds.
        """
        (slots,), (slot_probs,) = self.slot_chances(query[None], np.array([cosine]))
        slot_keys = slots * self.factors[..., None]
        for budget in PROBE_BUDGETS if cosine > 0 else ():
            probs, keys = self._likeliest(slot_probs, slot_keys, budget)
            cumulative_recall = 1 - np.prod(1 - np.cumsum(probs, axis=1), axis=0)
            if cumulative_recall[-1] >= recall:
                last = np.searchsorted(cumulative_recall, recall)
                return (
                    _bucket(keys[:, : last + 1].T.ravel()),
                    _safe_log(probs[:, last]) - THRESHOLD_MARGIN,
                )
        return None, np.full(len(self.salts), -np.inf)

    def _likeliest(
        self, slot_probs: np.ndarray, slot_keys: np.ndarray, budget: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find the probabilities and keys of each table's top ``budget`` buckets by beam search."""
        n_tables = len(self.salts)
        probs, keys = np.ones((n_tables, 1)), self.salts[:, None]
        for step_probs, step_keys in zip(
            slot_probs.swapaxes(0, 1), slot_keys.swapaxes(0, 1)
        ):
            probs = (step_probs[:, :, None] * probs[:, None]).reshape(n_tables, -1)
            keys = (step_keys[:, :, None] + keys[:, None]).reshape(n_tables, -1)
            if probs.shape[1] > budget:
                top_k = np.argpartition(-probs, budget, axis=1)[:, :budget]
                probs, keys = (
                    np.take_along_axis(array, top_k, 1) for array in (probs, keys)
                )
        order = np.argsort(-probs, axis=1)
        return np.take_along_axis(probs, order, 1), np.take_along_axis(keys, order, 1)


class Postings:
    """An index of the distinct ``buckets`` of a batch of unit vectors, encoded by their slots."""

    def __init__(
        self, projections: Projections, vectors: np.ndarray, buckets: np.ndarray
    ):
        self._projections = projections
        self._size = len(vectors)
        self._tables = []
        for keys, slots in zip(buckets.T, projections.slots(vectors).swapaxes(0, 1)):
            _, first_indices, bucket_ids = np.unique(
                keys, return_index=True, return_inverse=True
            )
            slots = slots[first_indices].T
            occupied = [
                (i, slot) for i, row in enumerate(slots) for slot in np.unique(row)
            ]
            function, slot = np.array(occupied, np.int64).reshape(-1, 2).T
            self._tables.append(
                (function, slot, slots[function] == slot[:, None], bucket_ids)
            )

    def probed(
        self, queries: np.ndarray, cosines: np.ndarray, thresholds: np.ndarray
    ) -> np.ndarray:
        """Return a query-by-vector mask, true where any of a vector's buckets meets a threshold."""
        if np.isinf(thresholds).all():
            return (thresholds[:, :1] < 0).repeat(self._size, 1)
        slots, probs = self._projections.slot_chances(queries, cosines)
        is_probed = np.zeros((len(queries), self._size), bool)
        for table, (function, slot, has_slot, bucket_ids) in enumerate(self._tables):
            slot_matches = slots[:, table, function] == slot[:, None]
            log_probs = _safe_log(
                (probs[:, table, function] * slot_matches).sum(axis=-1)
            )
            is_probed |= (
                log_probs @ has_slot.astype(float) >= thresholds[:, [table]]
            ).take(bucket_ids, 1)
        return is_probed


def _safe_log(probs: np.ndarray) -> np.ndarray:
    return np.log(np.maximum(probs, np.finfo(float).tiny))


def _normal_cdf(values: np.ndarray) -> np.ndarray:
    return (1 + np.vectorize(math.erf, otypes=[float])(values / math.sqrt(2))) / 2


def _bucket(keys: np.ndarray) -> np.ndarray:
    return splitmix64(keys.view(np.uint64)).view(np.int64)
