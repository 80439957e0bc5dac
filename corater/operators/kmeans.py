"""k-means clustering of rows with a ``vector`` column."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corater.functions.vectors import mean_vector
from corater.operators.sampling import SEED

Centers = list[list[float]]

MAX_ITERATIONS = 200

# Clusters per requested cluster in the fine-grained clustering that initializes ``fit_multiple_k``.
OVERCLUSTERING_FACTOR = 2

# MLlib's random initialization depends on the partitioning, so the partitioning is derived from
# the data alone to keep results reproducible.
POINTS_PER_TASK = 500_000
MIN_TASKS = 8


@dataclass(frozen=True)
class ClusterSummary:
    """The count, mean and sum of squared distances of the points assigned to one centre."""

    center: list[float]
    n_points: int
    mean: list[float]
    cost: float


def centers_to_column(centers: Centers) -> Column:
    """Return the centres as a constant array of vectors."""
    # Strings take one JVM call per centre, whereas numeric literals would take one per coordinate.
    center_arrays = [
        F.split(F.lit(" ".join(map(repr, center))), " ") for center in centers
    ]
    return F.array(*center_arrays).cast("array<array<double>>")


def assign(points: DataFrame, centers: Centers) -> DataFrame:
    """Add the nearest centre's ``cluster`` index, the ``center`` and the ``distance`` to it.

    Every vector must have the same dimension as the centres. Ties go to the first centre.
    """
    with_nearest = points.select(
        "*", F.inline(F.array(_nearest_center(F.col("vector"), centers)))
    )
    return with_nearest.select(
        *points.columns,
        "cluster",
        F.get(centers_to_column(centers), "cluster").alias("center"),
        F.sqrt("cost").alias("distance"),
    )


def summarize_clusters(points: DataFrame, centers: Centers) -> list[ClusterSummary]:
    """Summarize each centre's cluster in a single pass over the points."""
    if not centers:
        return []
    rows = (
        assign(points, centers)
        .groupBy("cluster")
        .agg(
            F.count("*"),
            mean_vector(F.col("vector"), len(centers[0])),
            F.sum(F.col("distance") * F.col("distance")),
        )
        .collect()
    )
    stats_by_cluster = {cluster: stats for cluster, *stats in rows}
    return [
        ClusterSummary(center, *stats_by_cluster.get(i, (0, center, 0.0)))
        for i, center in enumerate(centers)
    ]


def find_farthest_point(points: DataFrame, centers: Centers) -> list[float] | None:
    """Return the point farthest from its nearest centre, or None if every point is a centre."""
    candidates = assign(points, centers).filter(
        (F.col("distance") > 0) & ~F.isnan("distance")
    )
    farthest = candidates.orderBy(F.desc("distance"), "vector").first()
    return farthest and farthest.vector


def fit(
    points: DataFrame, k: int, converge_dist: float, seed: int = SEED
) -> list[ClusterSummary]:
    """Cluster materialized points into ``k`` clusters, or fewer if there are fewer distinct points.

    The returned centres have converged: moving each to the mean of its points would give a total
    squared shift of at most ``converge_dist``. MLlib bounds only the shift of its last iteration
    and may leave a cluster empty, so its result is checked and refined if necessary.
    """
    if k < 1 or converge_dist < 0:
        raise ValueError("k must be at least 1 and converge_dist must not be negative")
    centers = _fit_mllib_centers(points, k, math.sqrt(converge_dist / k), seed)
    return _run_lloyd_iterations(points, centers, k, converge_dist)


def fit_multiple_k(
    points: DataFrame, k_values: Sequence[int], converge_dist: float, seed: int = SEED
) -> dict[int, list[ClusterSummary]]:
    """Like ``fit`` for each of ``k_values``, initialized by merging one finer clustering down to k.

    Random initialization often leaves two natural clusters under one centre, which would make costs
    for different k incomparable. Initializing from merged clusters rarely does.
    """
    fine_centers = _fit_mllib_centers(
        points, OVERCLUSTERING_FACTOR * max(k_values), math.sqrt(converge_dist), seed
    )
    subclusters = [
        cluster
        for cluster in summarize_clusters(points, fine_centers)
        if cluster.n_points
    ]
    return {
        k: _run_lloyd_iterations(
            points, _merge_to_k_centers(subclusters, k), k, converge_dist
        )
        for k in k_values
    }


def find_cheapest_merge(groups: Sequence[tuple[list[float], float]]) -> tuple[int, int]:
    """Return the indices of the two (mean, size) groups whose merge increases the cost least."""

    def ward_distance(indices: tuple[int, int]) -> float:
        (mean_a, size_a), (mean_b, size_b) = (groups[index] for index in indices)
        return math.dist(mean_a, mean_b) * math.sqrt(
            size_a * size_b / (size_a + size_b)
        )

    return min(combinations(range(len(groups)), 2), key=ward_distance)


def _nearest_center(vector: Column, centers: Centers) -> Column:
    """Return the ``cluster`` with the smallest squared distance (``cost``); NaN counts as farthest.

    With dozens of centres, both higher-order array functions and unrolled sums take about ten times
    as long as an Arrow UDF.
    """
    centers_by_dim = np.array(centers, np.float64).T

    def find_nearest(vectors: pa.Array) -> pa.Array:
        coordinates = (
            np.asarray(vectors.flatten()).reshape(len(vectors), len(centers_by_dim)).T
        )
        with np.errstate(over="ignore", invalid="ignore"):
            costs = sum(
                (values - center_values[:, None]) ** 2
                for values, center_values in zip(coordinates, centers_by_dim)
            )
        min_cost = np.fmin.reduce(costs)
        cluster = (costs == min_cost).argmax(axis=0).astype(np.int32)
        return pa.record_batch({"cluster": cluster, "cost": min_cost}).to_struct_array()

    return F.arrow_udf(find_nearest, "cluster int, cost double")(vector)


def _fit_mllib_centers(
    points: DataFrame, k: int, tolerance: float, seed: int
) -> Centers:
    n_points = points.count()
    if n_points == 0:
        return []
    if k == 1:
        return [points.agg(F.min("vector")).first()[0]]
    shuffle_key = F.xxhash64("vector")
    features = (
        points.groupBy("vector")
        .count()
        .repartition(max(MIN_TASKS, n_points // POINTS_PER_TASK), shuffle_key)
        .sortWithinPartitions(shuffle_key)
        .select(array_to_vector("vector").alias("features"), "count")
    )
    # The block solver fails if initialization yields fewer than k centres.
    estimator = KMeans(
        k=k,
        tol=tolerance,
        maxIter=MAX_ITERATIONS,
        seed=seed,
        weightCol="count",
        solver="row",
    )
    centers = estimator.fit(features).clusterCenters()
    # Round for reproducibility: the last digits depend on the order in which tasks finish.
    return sorted([float(f"{value:.12g}") for value in center] for center in centers)


def _run_lloyd_iterations(
    points: DataFrame, centers: Centers, k: int, converge_dist: float
) -> list[ClusterSummary]:
    """Run Lloyd iterations until the centres converge, reseeding any empty clusters."""
    lowest_cost = math.inf
    while centers:
        non_empty = [
            cluster
            for cluster in summarize_clusters(points, centers)
            if cluster.n_points
        ]
        new_center = (
            find_farthest_point(points, centers) if len(non_empty) < k else None
        )
        if new_center and new_center not in centers:
            centers = [*(cluster.center for cluster in non_empty), new_center]
            continue
        cost = sum(cluster.cost for cluster in non_empty)
        shifts = [math.dist(cluster.center, cluster.mean) for cluster in non_empty]
        # The cost decreases with every iteration until only floating-point error remains.
        if (
            sum(shift * shift for shift in shifts) <= converge_dist
            or not cost < lowest_cost
        ):
            return non_empty
        centers, lowest_cost = [cluster.mean for cluster in non_empty], cost
    return []


def _merge_to_k_centers(subclusters: Sequence[ClusterSummary], k: int) -> Centers:
    groups = [(cluster.mean, cluster.n_points) for cluster in subclusters]
    while len(groups) > k:
        first, second = find_cheapest_merge(groups)
        means, sizes = zip(groups.pop(first), groups.pop(second - 1))
        groups.append((np.average(means, axis=0, weights=sizes).tolist(), sum(sizes)))
    return sorted(mean for mean, _ in groups)
