"""Similarity measures, computed from sums over the co-ratings (x, y) of a pair."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from corater.functions.numbers import clip


def cosine(sum_xy: Column, sum_xx: Column, sum_yy: Column) -> Column:
    """Return the cosine similarity ``sum_xy / sqrt(sum_xx * sum_yy)``, or 0 if a norm is zero."""
    return _normalize_product(sum_xy, sum_xx, sum_yy)


def pearson(
    count: Column,
    sum_x: Column,
    sum_y: Column,
    sum_xx: Column,
    sum_yy: Column,
    sum_xy: Column,
) -> Column:
    """Return the Pearson correlation of x and y in [-1, 1], or 0 if either has zero variance."""
    covariance = count * sum_xy - sum_x * sum_y
    variance_x = F.greatest(count * sum_xx - sum_x * sum_x, F.lit(0.0))
    variance_y = F.greatest(count * sum_yy - sum_y * sum_y, F.lit(0.0))
    return clip(_normalize_product(covariance, variance_x, variance_y), -1.0, 1.0)


def _normalize_product(
    dot_product: Column, sq_norm_x: Column, sq_norm_y: Column
) -> Column:
    # A single sqrt is exact for perfect squares; use two only near overflow or underflow.
    sq_norm_product = sq_norm_x * sq_norm_y
    norm = F.when(
        sq_norm_product.between(1e-300, 1e300), F.sqrt(sq_norm_product)
    ).otherwise(F.sqrt(sq_norm_x) * F.sqrt(sq_norm_y))
    return F.nanvl(F.coalesce(F.try_divide(dot_product, norm), F.lit(0.0)), F.lit(0.0))
