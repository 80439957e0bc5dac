"""Graph analysis of the ratings: k-core filtering, connected components and PageRank."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corater.operators import graph
from corater.operators.matrix import Axis, aggregate_to_cells
from corater.operators.recommender import (
    MIN_SUPPORT_ITEM_SETTINGS,
    build_neighbor_lists,
)
from corater.operators.similarity import similarities
from corater.sources.dataset import Dataset
from corater.workspace import pin

CORE_MIN_ITEMS = 20
CORE_MIN_USERS = 5

LINK_MIN_SIMILARITY = 0.98
LINK_MIN_RATERS = 10

WALK_STEPS = 20
WALK_DAMPING = 0.85


def dense_core_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter ratings to the k-core with at least 20 items per user and 5 users per item."""
    ratings = Dataset(spark, data_dir).ratings().drop("ts")
    return graph.compute_k_core(ratings, CORE_MIN_ITEMS, CORE_MIN_USERS)


def item_neighbor_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group items into connected components over high-similarity, high-support edges."""
    cells = pin(aggregate_to_cells(Dataset(spark, data_dir).ratings()))
    edges = similarities(cells, Axis.ITEM).filter(
        (F.col("n_common") >= LINK_MIN_RATERS)
        & (F.col("similarity") >= LINK_MIN_SIMILARITY)
    )
    return graph.find_connected_components(
        _distinct_item_ids(cells), edges
    ).withColumnRenamed("id", "item_id")


def item_walk_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each item's PageRank on the item neighbor graph."""
    cells = pin(aggregate_to_cells(Dataset(spark, data_dir).ratings()))
    edges = build_neighbor_lists(cells, MIN_SUPPORT_ITEM_SETTINGS)
    ranks = graph.compute_pagerank(
        _distinct_item_ids(cells), edges, WALK_STEPS, WALK_DAMPING
    )
    return ranks.withColumnRenamed("id", "item_id")


def _distinct_item_ids(cells: DataFrame) -> DataFrame:
    return cells.select(F.col("item_id").alias("id")).distinct()
