"""Least squares from sufficient statistics.

The count, means and covariances of the features and the target determine both the scaler and the
fit. Spark computes them in one numerically stable pass for any number of groups, and group moments
can be merged. Fitting multiple folds, days or penalties therefore needs no extra passes.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement, product

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import array, avg, count, covar_pop

from roadair.functions.numeric import STDDEV_TOLERANCE
from roadair.session import register_module_by_value

register_module_by_value(__name__)

# Singular values below this fraction of the largest are treated as zero (exact collinearity).
COLLINEARITY_TOLERANCE = 1e-12


def moment_aggregates(columns: Sequence[str]) -> list[Column]:
    """Build aggregates for `rows`, the `mean` vector and the flattened population `covariance`."""
    pairs = combinations_with_replacement(columns, 2)
    covariances = {frozenset(pair): covar_pop(*pair) for pair in pairs}
    matrix = [covariances[frozenset(pair)] for pair in product(columns, repeat=2)]
    return [
        count("*").alias("rows"),
        array(*map(avg, columns)).alias("mean"),
        array(*matrix).alias("covariance"),
    ]


@dataclass(frozen=True)
class Moments:
    """The row count, means and covariances of a non-empty dataset. The target column is last."""

    rows: int
    mean: np.ndarray
    covariance: np.ndarray

    @classmethod
    def from_row(cls, row: Row) -> Moments:
        """Build an instance from a row of `moment_aggregates` results."""
        return cls(
            row.rows,
            np.array(row.mean),
            np.reshape(row.covariance, (len(row.mean), -1)),
        )

    def __add__(self, other: Moments) -> Moments:
        n_rows = self.rows + other.rows
        weight = other.rows / n_rows
        delta = other.mean - self.mean
        within = (1 - weight) * self.covariance + weight * other.covariance
        between = weight * (1 - weight) * np.outer(delta, delta)
        return Moments(n_rows, self.mean + weight * delta, within + between)


def compute_moments_by_key(
    df: DataFrame, key: str, columns: Sequence[str]
) -> dict[object, Moments]:
    """Collect the moments per value of a low-cardinality key (e.g. fold or date), in key order."""
    groups = df.groupBy(key).agg(*moment_aggregates(columns)).collect()
    return {row[key]: Moments.from_row(row) for row in sorted(groups)}


def solve_ridge(
    covariance: np.ndarray, penalty: float | np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return feature scales and standardised coefficients for one covariance matrix or a batch.

    The coefficients minimise the mean squared error plus `penalty` times their sum of squares.
    If the solution is not unique, the minimum-norm one is returned. A constant feature gets
    scale 1 and coefficient 0.
    """
    feature_cov = covariance[..., :-1, :-1]
    target_cov = covariance[..., :-1, -1]
    stddev = np.sqrt(np.abs(np.diagonal(feature_cov, axis1=-2, axis2=-1)))
    has_variance = stddev >= STDDEV_TOLERANCE
    scale = np.where(has_variance, stddev, 1.0)
    inv_scale = has_variance / scale
    correlation = feature_cov * inv_scale[..., :, None] * inv_scale[..., None, :]
    ridge = np.multiply.outer(penalty, np.eye(scale.shape[-1]))
    inverse = np.linalg.pinv(
        correlation + ridge, rcond=COLLINEARITY_TOLERANCE, hermitian=True
    )
    weights = np.einsum("...ij,...j->...i", inverse, target_cov * inv_scale)
    return scale, np.where(has_variance, weights, 0.0)
