"""k-means clustering of raw vectors and of users' genre preferences."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corater.functions.vectors import squared_distance
from corater.operators import kmeans
from corater.operators.catalog import build_taste_profiles
from corater.operators.matrix import aggregate_to_cells
from corater.operators.sampling import SEED
from corater.sources.dataset import Dataset
from corater.sources.literals import create_literal_table
from corater.sources.readers import DEFAULT_DIMENSION, read_point_files
from corater.sources.sinks import write_table
from corater.workspace import new_temp_path, pin

CLUSTERS = 2
CONVERGE_DIST = 5.0
CLUSTER_COUNTS = (2, 4, 8, 16)

SEGMENTS = 6
SEGMENT_CONVERGE_DIST = 1e-3

# Ratings are scaled down if any exceeds 2**SAFE_EXPONENT, so that their squares do not overflow.
SAFE_EXPONENT = 400

_CLUSTER_SCHEMA = "cluster int, center array<double>, n_points bigint, cost double"


def kmeans_cluster_job(
    spark: SparkSession,
    inputs: Sequence[str],
    output: str,
    k: int = CLUSTERS,
    converge_dist: float = CONVERGE_DIST,
    dimension: int = DEFAULT_DIMENSION,
    seed: int = SEED,
    strict: bool = False,
) -> DataFrame:
    """Cluster space-separated vectors and write the centres and each point's assignment."""
    points = pin(
        read_point_files(spark, inputs, dimension, f"{output}/rejected.parquet", strict)
    )
    clusters = kmeans.fit(points, k, converge_dist, seed)
    centers = create_literal_table(spark, _clusters_to_rows(clusters), _CLUSTER_SCHEMA)
    centers.write.parquet(f"{output}/centers.parquet")
    assignments = kmeans.assign(points, [cluster.center for cluster in clusters])
    return write_table(assignments.drop("vector"), f"{output}/assignments.parquet")


def kmeans_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run k-means with k = 2 and return each point's cluster, centre and distance."""
    input_path = Dataset(spark, data_dir).path("point_lines")
    return kmeans_cluster_job(spark, [input_path], new_temp_path(spark, "kmeans"))


def choose_cluster_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cluster centres, sizes and costs for several values of k, for the elbow method."""
    points = pin(
        read_point_files(spark, [Dataset(spark, data_dir).path("point_lines")])
    )
    fits_by_k = kmeans.fit_multiple_k(points, CLUSTER_COUNTS, CONVERGE_DIST)
    complete_fits = {
        k: clusters for k, clusters in fits_by_k.items() if len(clusters) == k
    }
    rows = [
        (k, *row)
        for k, clusters in complete_fits.items()
        for row in _clusters_to_rows(clusters)
    ]
    return create_literal_table(spark, rows, f"k int, {_CLUSTER_SCHEMA}")


def user_taste_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into six genre-preference segments, with their distance to the segment mean."""
    dataset = Dataset(spark, data_dir)
    max_abs_rating = dataset.ratings().agg(F.max(F.abs("rating"))).first()[0] or 0.0
    scale = 2.0 ** max(math.frexp(max_abs_rating)[1] - SAFE_EXPONENT, 0)
    cells = pin(
        aggregate_to_cells(
            dataset.ratings().withColumn("rating", F.col("rating") / scale)
        )
    )
    profiles = pin(
        build_taste_profiles(cells, dataset.table("films"), dataset.table("genres"))
    )
    segments = kmeans.fit(profiles, SEGMENTS, SEGMENT_CONVERGE_DIST)
    segment_mean = F.get(
        kmeans.centers_to_column([segment.mean for segment in segments]), "cluster"
    )
    return kmeans.assign(profiles, [segment.center for segment in segments]).select(
        "user_id",
        "n_ratings",
        F.col("cluster").alias("segment"),
        (F.sqrt(squared_distance(F.col("vector"), segment_mean)) * scale).alias(
            "distance"
        ),
    )


def _clusters_to_rows(clusters: Sequence[kmeans.ClusterSummary]) -> list[tuple]:
    return [
        (index, cluster.center, cluster.n_points, cluster.cost)
        for index, cluster in enumerate(clusters)
    ]
