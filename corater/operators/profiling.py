"""Summary statistics, distributions and data quality checks for a ratings dataset."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corater.functions.numbers import is_finite
from corater.functions.ratings import has_ids, is_on_scale
from corater.operators.matrix import CELL_KEY_COLUMNS, Axis, count_ratings
from corater.operators.ranking import top_k_per_group

# 2^14 HyperLogLog registers give a standard error below 1%.
SKETCH_BITS = 14

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def compute_summary(ratings: DataFrame) -> DataFrame:
    """Return one row with exact user, item, rating and distinct pair counts, and matrix density."""
    axis_keys = [
        F.struct(F.lit(axis is Axis.USER).alias("is_user"), *_axis_id_columns(axis))
        for axis in Axis
    ]
    counts_per_id = (
        ratings.groupBy(*CELL_KEY_COLUMNS)
        .count()
        .select(F.inline(F.array(*axis_keys)), "count")
        .groupBy("is_user", *CELL_KEY_COLUMNS)
        .agg(F.sum("count").alias("n_ratings"), F.count("*").alias("n_pairs"))
    )
    is_user = F.col("is_user")
    counts = counts_per_id.agg(
        F.count_if(is_user).alias("n_users"),
        F.count_if(~is_user).alias("n_items"),
        _sum_or_zero(F.when(is_user, F.col("n_ratings"))).alias("n_ratings"),
        _sum_or_zero(F.when(is_user, F.col("n_pairs"))).alias("n_pairs"),
    )
    matrix_size = F.col("n_users").cast("double") * F.col("n_items")
    return counts.withColumn("density", F.try_divide("n_pairs", matrix_size))


def compute_approx_summary(ratings: DataFrame, period: Column) -> DataFrame:
    """Return exact rating counts and approximate distinct user, item and pair counts per period.

    An extra ``all`` row merges the periods' HyperLogLog sketches, so the ratings are read once.
    """
    metric_keys = {
        "n_users": ["user_id"],
        "n_items": ["item_id"],
        "n_pairs": CELL_KEY_COLUMNS,
    }
    per_period = ratings.groupBy(period.alias("period")).agg(
        F.count("*").alias("n_ratings"),
        *[
            F.hll_sketch_agg(F.xxhash64(*key_columns), SKETCH_BITS).alias(name)
            for name, key_columns in metric_keys.items()
        ],
    )
    overall = per_period.agg(
        F.lit("all").alias("period"),
        _sum_or_zero(F.col("n_ratings")).alias("n_ratings"),
        *[F.hll_union_agg(name).alias(name) for name in metric_keys],
    )
    estimates = {name: F.hll_sketch_estimate(name) for name in metric_keys}
    return per_period.unionByName(overall).withColumns(estimates)


def compute_activity_quantiles(
    ratings: DataFrame, per_mille: Sequence[int]
) -> DataFrame:
    """Return approximate quantiles of the number of ratings per user and per item."""
    lengths = _history_lengths(ratings, Axis.USER).unionByName(
        _history_lengths(ratings, Axis.ITEM)
    )
    probabilities = [level / 1000 for level in per_mille]
    return (
        lengths.groupBy("axis")
        .agg(
            F.lit(list(per_mille)).alias("per_mille"),
            F.percentile_approx("n_ratings", probabilities, QUANTILE_ACCURACY).alias(
                "history_length"
            ),
            F.count("*").alias("n_entities"),
            F.max("n_ratings").alias("max_length"),
        )
        .select(
            "axis",
            F.inline(F.arrays_zip("per_mille", "history_length")),
            "n_entities",
            "max_length",
        )
    )


def compute_cap_costs(ratings: DataFrame, axis: Axis, caps: Sequence[int]) -> DataFrame:
    """Count capped histories, retained ratings and co-rating pairs for each history length cap.

    A cap of 0 means no limit.
    """
    length = F.col("n_ratings")

    def build_cost_struct(cap: int) -> Column:
        capped_length = F.least(length, F.lit(cap)) if cap else length
        pair_count = F.shiftright(capped_length, 1) * (
            capped_length - 1 + capped_length % 2
        )
        return F.struct(
            F.lit(axis.value).alias("axis"),
            F.lit(cap).alias("cap"),
            F.count_if(capped_length < length).alias("n_capped"),
            _sum_or_zero(capped_length).alias("n_kept"),
            _sum_or_zero(pair_count).alias("n_pairs"),
        )

    costs = count_ratings(ratings, axis).agg(
        F.array(*map(build_cost_struct, caps)).alias("costs")
    )
    return costs.select(F.inline("costs"))


def audit_rating_log(log: DataFrame, users: DataFrame, items: DataFrame) -> DataFrame:
    """Validate a raw log, reporting the failure count and first failing line per ``check_name``."""
    rating = F.col("rating")
    report = _summarize_failures(
        log.withColumn("n", F.lit(1)),
        null_user=F.col("user_id").isNull(),
        null_item=F.col("item_id").isNull(),
        null_ts=F.col("ts").isNull(),
        unusable_rating=~is_finite(rating),
        off_scale=is_finite(rating) & ~is_on_scale(),
    )
    for axis, dimension in ((Axis.USER, users), (Axis.ITEM, items)):
        counts_per_id = _count_by_key(
            log.filter(F.col(axis.column).isNotNull()), [axis.column]
        )
        unmatched = counts_per_id.join(dimension, axis.column, "left_anti")
        report = report.unionByName(
            _summarize_failures(unmatched, **{f"unknown_{axis}": F.lit(True)})
        )
    return report.unionByName(
        _summarize_failures(_count_duplicate_pairs(log), repeated_pair=F.lit(True))
    )


def _count_duplicate_pairs(log: DataFrame) -> DataFrame:
    """Return the duplicate count and first duplicate's line for each repeated user-item pair."""
    rows = log.filter(has_ids()).select(*CELL_KEY_COLUMNS, "line_no")
    first_duplicates = top_k_per_group(rows, CELL_KEY_COLUMNS, ["line_no"], 2).filter(
        F.col("rank") == 2
    )
    duplicate_counts = (
        rows.groupBy(*CELL_KEY_COLUMNS)
        .agg((F.count("*") - 1).alias("n"))
        .filter(F.col("n") > 0)
    )
    return first_duplicates.join(duplicate_counts, CELL_KEY_COLUMNS)


def _count_by_key(log: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    return log.groupBy(*key_columns).agg(
        F.count("*").alias("n"), F.min("line_no").alias("line_no")
    )


def _summarize_failures(groups: DataFrame, **checks: Column) -> DataFrame:
    """Return one report row per check. Each input row represents ``n`` rows, first at ``line_no``."""
    results = [
        F.struct(
            F.lit(name).alias("check_name"),
            _sum_or_zero(F.when(is_failure, F.col("n"))).alias("n_rows"),
            F.min(F.when(is_failure, F.col("line_no"))).alias("first_line_no"),
        )
        for name, is_failure in checks.items()
    ]
    return groups.agg(F.array(*results).alias("results")).select(F.inline("results"))


def _history_lengths(ratings: DataFrame, axis: Axis) -> DataFrame:
    return count_ratings(ratings, axis).select(
        F.lit(axis.value).alias("axis"), "n_ratings"
    )


def _axis_id_columns(axis: Axis) -> list[Column]:
    """Return both id columns, with the other axis's id set to null."""
    return [
        F.when(F.lit(name == axis.column), F.col(name)).alias(name)
        for name in CELL_KEY_COLUMNS
    ]


def _sum_or_zero(value: Column) -> Column:
    return F.coalesce(F.sum(value), F.lit(0))
