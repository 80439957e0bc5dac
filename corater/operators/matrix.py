"""The sparse user-by-item rating matrix.

A *cell* aggregates all ratings that one user gave one item. Every repeated rating still counts, but
an account that rates the same few items millions of times is reduced to a few rows before any join.
"""

from collections.abc import Sequence
from enum import StrEnum

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corater.operators.skew import salted_join

CELL_KEY_COLUMNS = ["user_id", "item_id"]
CELL_STAT_COLUMNS = ["n", "total", "squares", "low", "high"]


class Axis(StrEnum):
    """An axis of the matrix. Operators take one so that the same code handles users and items."""

    USER = "user"
    ITEM = "item"

    @property
    def column(self) -> str:
        """The name of this axis's id column."""
        return f"{self.value}_id"

    @property
    def other(self) -> "Axis":
        """The opposite axis."""
        return Axis.ITEM if self is Axis.USER else Axis.USER


def key_by_axis(df: DataFrame, axis: Axis) -> DataFrame:
    """Rename the id column of ``axis`` to ``id`` and that of the opposite axis to ``via_id``."""
    return df.withColumnsRenamed({axis.column: "id", axis.other.column: "via_id"})


def count_by_rating_value(ratings: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Return one row per user, item and rating value, with the number of ``times`` it was given."""
    return ratings.groupBy(*scope, *CELL_KEY_COLUMNS, "rating").agg(
        F.count("*").alias("times")
    )


def aggregate_to_cells(
    ratings: DataFrame, scope: Sequence[str] = (), count_column: str | None = None
) -> DataFrame:
    """Aggregate ratings into cells with the columns ``n``, ``total``, ``squares``, ``low`` and ``high``.

    ``count_column`` names a column holding the number of identical ratings that a row represents.
    """
    rating = F.col("rating").cast("double")
    count = F.col(count_column) if count_column else F.lit(1)
    return ratings.groupBy(*scope, *CELL_KEY_COLUMNS).agg(
        F.sum(count).alias("n"),
        F.sum(count * rating).alias("total"),
        F.sum(count * rating * rating).alias("squares"),
        F.min(rating).alias("low"),
        F.max(rating).alias("high"),
    )


def merge_cells(cells: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Merge cells with the same user and item, such as those from different batches."""
    return cells.groupBy(*scope, *CELL_KEY_COLUMNS).agg(
        *[F.sum(name).alias(name) for name in ("n", "total", "squares")],
        F.min("low").alias("low"),
        F.max("high").alias("high"),
    )


def compute_rating_totals(
    cells: DataFrame, axis: Axis, scope: Sequence[str] = ()
) -> DataFrame:
    """Return the count (``n``) and sum (``total``) of each user's or item's ratings."""
    return cells.groupBy(*scope, axis.column).agg(
        F.sum("n").alias("n"), F.sum("total").alias("total")
    )


def with_means(df: DataFrame, cells: DataFrame) -> DataFrame:
    """Add ``user_mean`` and ``item_mean``, computed from ``cells``; null for an unknown id."""
    for axis in Axis:
        mean = (F.col("total") / F.col("n")).alias(f"{axis}_mean")
        means = compute_rating_totals(cells, axis).select(axis.column, mean)
        df = salted_join(df, means, [axis.column], "left")
    return df


def global_mean(cells: DataFrame) -> float | None:
    """Return the mean of all ratings, or None if there are none."""
    return cells.agg(F.sum("total") / F.sum("n")).first()[0]


def count_ratings(ratings: DataFrame, axis: Axis) -> DataFrame:
    """Count the rows of each user or item, as ``n_ratings``."""
    return ratings.groupBy(axis.column).agg(F.count("*").alias("n_ratings"))


def with_min_interactions(
    ratings: DataFrame, axis: Axis, min_ratings: int = 2
) -> DataFrame:
    """Keep the rows of users (or items) with at least ``min_ratings`` rows, and add ``n_ratings``."""
    active_ids = count_ratings(ratings, axis).filter(F.col("n_ratings") >= min_ratings)
    return salted_join(ratings, active_ids, [axis.column])
