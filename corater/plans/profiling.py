"""Dataset size and data quality reports, used to choose settings before a run."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corater.functions.dates import month_of_seconds
from corater.operators import profiling
from corater.operators.evaluation import overlap_report
from corater.operators.matrix import Axis
from corater.sources.dataset import Dataset
from corater.sources.readers import read_heldout_files, read_rating_files

# History length caps to compare; 0 means no cap.
CANDIDATE_CAPS = (50, 100, 250, 500, 1000, 0)

QUANTILES_PER_MILLE = (100, 500, 900, 990, 999)


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact counts of users, items, ratings and user-item pairs, plus matrix density."""
    return profiling.compute_summary(Dataset(spark, data_dir).ratings())


def approx_dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users, items and pairs per UTC month and overall, in a single scan."""
    month = F.substring(month_of_seconds(F.col("ts")).cast("string"), 1, len("yyyy-mm"))
    period = F.coalesce(month, F.lit("unknown"))
    return profiling.compute_approx_summary(Dataset(spark, data_dir).ratings(), period)


def approx_activity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of user and item history length to help choose thresholds and caps."""
    return profiling.compute_activity_quantiles(
        Dataset(spark, data_dir).ratings(), QUANTILES_PER_MILLE
    )


def interaction_cap_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ratings and rating pairs retained under each candidate cap."""
    ratings = Dataset(spark, data_dir).ratings()
    user_costs, item_costs = (
        profiling.compute_cap_costs(ratings, axis, CANDIDATE_CAPS) for axis in Axis
    )
    return user_costs.unionByName(item_costs)


def audit_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count log rows with null fields, invalid ratings, unknown IDs or duplicate pairs."""
    data = Dataset(spark, data_dir)
    return profiling.audit_rating_log(
        data.table("rating_log"), data.table("raters"), data.table("films")
    )


def audit_heldout_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count held-out ratings that leak from the training set or have cold-start IDs."""
    data = Dataset(spark, data_dir)
    return overlap_report(
        read_rating_files(spark, [data.path("train_lines")]),
        read_heldout_files(spark, [data.path("test_lines")]),
    )
