"""Streaming k-means with exponential decay of older points."""

import math
from itertools import compress
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corater.operators import kmeans
from corater.sources.formats import parse_points
from corater.sources.literals import create_literal_table
from corater.sources.readers import DEFAULT_DIMENSION
from corater.sources.tables import AppendTable, KeyedTable
from corater.streaming.runner import TriggerConfig, run_stream, read_delivery_stream

CLUSTERS = 8
HALF_LIFE = 1.0

# Later batches keep refining the centers, so the initial fit can use a loose tolerance.
FIRST_FIT_CONVERGE_DIST = 1.0

# A cluster with less than this percentage of the total weight is dying and gets reseeded.
ABANDONED_PERCENT = 1

# Number of points sampled from a delivery as candidates when reseeding a center.
TRIAL_POINTS = 128

_CENTER_SCHEMA = (
    "delivery bigint, cluster int, n_delivered bigint, start_center array<double>,"
    " n_points bigint, cost double, weight double, center array<double>, first_batch bigint"
)
_POINT_SCHEMA = "delivery bigint, vector array<double>"
_REJECTED_SCHEMA = "delivery bigint, line string, fault string"


def stream_kmeans_job(
    spark: SparkSession,
    inbox: str,
    output: str,
    k: int = CLUSTERS,
    half_life: float = HALF_LIFE,
    dimension: int = DEFAULT_DIMENSION,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Run streaming k-means over numbered deliveries of vectors, with exponential decay.

    A delivery is a ``delivery=<n>`` partition of ``inbox``; those without points are ignored.
    Returns k rows per delivery. Each of its ``n_delivered`` points is assigned to the nearest
    ``start_center``; ``n_points`` and ``cost`` are the count and sum of squared distances of the
    assigned points, so a rising cost indicates drift. ``center`` is the weighted mean of the
    cluster's decayed history and these points. ``weight`` is their combined weight, with each
    point's weight halving every ``half_life`` deliveries.

    When more files arrive for a delivery, it and all later deliveries are recomputed from their
    stored points, so the centers do not depend on how deliveries are split into files or batches.
    """
    if half_life <= 0:
        raise ValueError(f"The half-life must be positive, not {half_life}")
    centers_table = KeyedTable(spark, f"{output}/centers", _CENTER_SCHEMA, ["delivery"])
    points_table = AppendTable(spark, f"{output}/points", _POINT_SCHEMA)
    rejected_table = AppendTable(spark, f"{output}/rejected", _REJECTED_SCHEMA)

    def process_batch(batch_id: int, batch_df: DataFrame) -> None:
        rejected_table.append(batch_id, batch_df.filter(F.col("fault").isNotNull()))
        points_table.append(batch_id, batch_df.filter(F.col("fault").isNull()))
        delivery_ids = [
            delivery_id
            for (delivery_id,) in points_table.read([batch_id])
            .select("delivery")
            .distinct()
            .collect()
        ]
        if not delivery_ids:
            return
        history_df = centers_table.read_before(batch_id)
        needs_recompute = F.col("delivery") >= min(delivery_ids)
        first_batch_ids = dict.fromkeys(delivery_ids, batch_id)
        first_batch_ids |= dict(
            history_df.filter(needs_recompute)
            .select("delivery", "first_batch")
            .collect()
        )
        latest_rows = (
            history_df.filter(~needs_recompute)
            .orderBy(F.desc("delivery"), "cluster")
            .take(k)
        )
        state = [
            _Center(*row)
            for row in latest_rows
            if row.delivery == latest_rows[0].delivery
        ]
        rows = []
        for delivery, first_batch_id in sorted(first_batch_ids.items()):
            delivery_df = points_table.read(range(first_batch_id, batch_id + 1)).filter(
                F.col("delivery") == delivery
            )
            updated_clusters = _update_clusters(
                delivery_df.select("vector"), state, k, 0.5 ** (1 / half_life)
            )
            state = [
                _Center(delivery, idx, *stats, first_batch_id)
                for idx, stats in enumerate(updated_clusters)
            ]
            rows += state
        centers_table.upsert(
            batch_id, create_literal_table(spark, rows, _CENTER_SCHEMA)
        )

    parsed_df = parse_points(read_delivery_stream(spark, inbox, pace), dimension)
    fault = F.when(F.isnull("delivery"), "no_delivery").otherwise(F.col("fault"))
    run_stream(parsed_df.withColumn("fault", fault), process_batch, output, pace)
    return centers_table.read().drop("first_batch")


class _Center(NamedTuple):
    delivery: int
    cluster: int
    n_delivered: int
    start_center: list[float]
    n_points: int
    cost: float
    weight: float
    center: list[float]
    first_batch: int


def _update_clusters(
    points_df: DataFrame, previous: list[_Center], k: int, decay: float
) -> list[tuple]:
    """Return each cluster's ``_Center`` fields, ``n_delivered`` to ``center``, for one delivery."""
    if previous:
        threshold = ABANDONED_PERCENT * sum(row.weight for row in previous)
        start_centers = _reseed_dying_centers(
            points_df, previous, [100 * row.weight < threshold for row in previous]
        )
        prior_weights = [
            0.0 if 100 * row.weight < threshold else row.weight * decay
            for row in previous
        ]
    else:
        fitted = kmeans.fit_multiple_k(points_df, [k], FIRST_FIT_CONVERGE_DIST)[k]
        # With fewer than k distinct points, pad to k by repeating the fitted centers.
        start_centers, prior_weights = [
            fitted[idx % len(fitted)].center for idx in range(k)
        ], [0.0] * k
    clusters = kmeans.summarize_clusters(points_df, start_centers)
    n_delivered = sum(cluster.n_points for cluster in clusters)
    return [
        (n_delivered, *_update_center(cluster, weight))
        for cluster, weight in zip(clusters, prior_weights)
    ]


def _reseed_dying_centers(
    points_df: DataFrame, previous: list[_Center], dying_mask: list[bool]
) -> kmeans.Centers:
    """Return the previous centers, with dying ones moved to where the points fit worst."""
    centers = [row.center for row in previous]
    if any(dying_mask):
        sample = [
            row.vector
            for row in points_df.orderBy(F.xxhash64("vector")).take(TRIAL_POINTS)
        ]
        active_centers = [
            center for center, is_dying in zip(centers, dying_mask) if not is_dying
        ]
        for idx in compress(range(len(centers)), dying_mask):
            centers[idx] = (
                _select_best_new_center(sample, active_centers or centers)
                or centers[idx]
            )
            active_centers.append(centers[idx])
    return centers


def _select_best_new_center(
    sample: kmeans.Centers, centers: kmeans.Centers
) -> list[float] | None:
    """Return the sampled point that, as a new center, most reduces the other points' distances."""
    candidates = [vector for vector in sample if vector not in centers]
    min_distances = [
        min(math.dist(vector, center) for center in centers) for vector in candidates
    ]

    # A candidate's own distance is only a tiebreaker; otherwise an outlier would always win.
    def compute_gain(idx: int) -> tuple[float, float]:
        reductions = [
            max(dist - math.dist(point, candidates[idx]), 0)
            for point, dist in zip(candidates, min_distances)
        ]
        return sum(reductions[:idx] + reductions[idx + 1 :]), min_distances[idx]

    return (
        candidates[max(range(len(candidates)), key=compute_gain)]
        if candidates
        else None
    )


def _update_center(cluster: kmeans.ClusterSummary, prior_weight: float) -> tuple:
    weight = prior_weight + cluster.n_points
    step_size = cluster.n_points / weight if cluster.n_points else 0.0
    center = [
        (1 - step_size) * old + step_size * new
        for old, new in zip(cluster.center, cluster.mean)
    ]
    return cluster.center, cluster.n_points, cluster.cost, weight, center
