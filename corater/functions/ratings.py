"""Validation predicates and scale bounds for ratings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from corater.functions.numbers import clip, is_finite

# The documented rating scale.
MIN_RATING = 1.0
MAX_RATING = 5.0
MIDPOINT_RATING = (MIN_RATING + MAX_RATING) / 2


def has_ids() -> Column:
    """Return true for rows with a non-null ``user_id`` and ``item_id``."""
    return F.col("user_id").isNotNull() & F.col("item_id").isNotNull()


def is_valid_rating() -> Column:
    """Return true for rows with both ids and a finite ``rating``, even if it is out of range."""
    return has_ids() & is_finite(F.col("rating"))


def is_on_scale() -> Column:
    """Return true for rows whose ``rating`` is within the documented scale."""
    return F.col("rating").between(MIN_RATING, MAX_RATING)


def clip_to_scale(prediction: Column) -> Column:
    """Clip a prediction to the documented rating scale."""
    return clip(prediction, MIN_RATING, MAX_RATING)
