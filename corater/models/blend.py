"""Least-squares linear blend of several predictors."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Tolerances below which predictors are treated as constant or collinear, respectively.
MIN_RELATIVE_SPREAD = 1e-12
MIN_INDEPENDENCE = 1e-12


@dataclass(frozen=True)
class BlendModel:
    """Fitted ``weights`` by predictor, plus ``intercept``; empty if there is no unique solution."""

    n_rows: int
    weights: dict[str, float]
    rmse: float | None


def fit_blend(
    df: DataFrame, predictors: Sequence[str], target: str = "rating"
) -> BlendModel:
    """Fit ordinary least squares from a covariance matrix computed in a single pass."""
    columns = [*predictors, target]
    n_rows, means, covariances = df.agg(
        F.count("*"),
        F.array(*map(F.avg, columns)),
        F.array(
            *[
                F.array(*[F.covar_pop(*sorted((x, y))) for y in columns])
                for x in columns
            ]
        ),
    ).first()
    empty_model = BlendModel(n_rows, {}, None)
    if n_rows <= len(predictors):
        return empty_model
    means = np.array(means)
    covariances = np.array(covariances)
    cov_xx = covariances[:-1, :-1]
    cov_xy = covariances[:-1, -1]
    stddevs = np.sqrt(cov_xx.diagonal())
    if not np.isfinite(covariances).all() or any(
        stddevs <= MIN_RELATIVE_SPREAD * abs(means[:-1])
    ):
        return empty_model
    correlations = cov_xx / np.outer(stddevs, stddevs)
    if np.linalg.eigvalsh(correlations).min() < MIN_INDEPENDENCE:
        return empty_model
    coefficients = np.linalg.solve(correlations, cov_xy / stddevs) / stddevs
    weights = dict(zip(predictors, coefficients.tolist()))
    weights["intercept"] = float(means[-1] - coefficients @ means[:-1])
    return BlendModel(
        n_rows,
        weights,
        math.sqrt(max(covariances[-1, -1] - coefficients @ cov_xy, 0.0)),
    )
