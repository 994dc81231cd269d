"""Robust income regression using the Huber loss, which grows only linearly for large residuals.

MLlib's Huber regression re-estimates the scale during fitting. Here the threshold is fixed by the ordinary least
squares (OLS) fit, so the loss is piecewise quadratic and Newton's method reaches the exact minimum once it has
identified the outliers.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    greatest,
    least,
    lit,
    sqrt,
    stddev_pop,
)

from zoneflow.models.income import least_squares_aggregates
from zoneflow.operators.tables import summary_table
from zoneflow.schemas import DOUBLE, LONG, build_schema

THRESHOLD_RMSE_MULTIPLIER = 1.35

_DAMPING_FACTORS = (0, 0.01, 1)
# Convergence tolerance for the mean gradient, relative to the Huber threshold.
_TOLERANCE = 1e-10
_RESULT_SCHEMA = build_schema(
    row_count=LONG, threshold=DOUBLE, slope=DOUBLE, intercept=DOUBLE, loss=DOUBLE
)


@dataclass(frozen=True)
class _CandidateStep:
    """A correction to the OLS coefficients, with its loss, negative gradient (``pull``) and Hessian (``curvature``)."""

    correction: np.ndarray
    loss: float
    pull: np.ndarray
    curvature: np.ndarray


def fit_robust_regression(features_df: DataFrame) -> DataFrame:
    """Fit a Huber regression of ``rfd`` on ``price``.

    Returns one row with the row count, threshold, coefficients and total loss. Scans the input several times.
    """
    price, income = col("price"), col("rfd")
    row_count, mean, stddev, slope, intercept = features_df.agg(
        count("*"),
        avg(price),
        stddev_pop(price),
        *least_squares_aggregates(income, price),
    ).first()
    if slope is None or not np.isfinite([slope, stddev]).all():
        return summary_table(
            features_df.sparkSession,
            [(row_count, None, None, None, None)],
            _RESULT_SCHEMA,
        )

    # Regressing the OLS residuals on standardized prices keeps the equations well conditioned.
    points = features_df.select(
        (price - mean) / stddev, income - intercept - slope * price
    ).toDF("x", "y")
    (rmse,) = points.agg(sqrt(avg(col("y") ** 2))).first()
    threshold = THRESHOLD_RMSE_MULTIPLIER * rmse
    best = _minimize_loss(points, threshold, row_count)
    intercept_delta, slope_delta = best.correction.tolist()
    coefficients = (
        slope + slope_delta / stddev,
        intercept + intercept_delta - slope_delta * mean / stddev,
    )
    return summary_table(
        features_df.sparkSession,
        [(row_count, threshold, *coefficients, best.loss)],
        _RESULT_SCHEMA,
    )


def _minimize_loss(
    points: DataFrame, threshold: float, row_count: int
) -> _CandidateStep:
    """Minimize the Huber loss with a damped Newton method.

    Each iteration evaluates one step per damping factor. The most heavily damped step never increases the loss.
    """

    def has_converged(step: _CandidateStep) -> bool:
        return np.abs(step.pull).max() <= _TOLERANCE * threshold * row_count

    (best,) = _evaluate_steps(points, threshold, [np.zeros(2)])
    min_metrics = np.full(2, np.inf)
    while not has_converged(best):
        # Near the minimum the loss stops changing in double precision, but the gradient keeps shrinking.
        metrics = np.array([best.loss, np.abs(best.pull).max()])
        if not (metrics < min_metrics).any():
            raise ArithmeticError(
                f"The robust fit stopped improving at a loss of {best.loss} without converging"
            )
        min_metrics = np.minimum(min_metrics, metrics)
        hessians = [
            (1 - damping) * best.curvature + damping * row_count * np.eye(2)
            for damping in _DAMPING_FACTORS
        ]
        corrections = [
            best.correction + np.linalg.pinv(hessian) @ best.pull
            for hessian in hessians
        ]
        best = min(
            _evaluate_steps(points, threshold, corrections),
            key=lambda step: (not has_converged(step), step.loss),
        )
    return best


def _evaluate_steps(
    points: DataFrame, threshold: float, corrections: list[np.ndarray]
) -> list[_CandidateStep]:
    x = col("x")

    def build_aggregates(intercept_delta: float, slope_delta: float) -> Column:
        residual = col("y") - intercept_delta - slope_delta * x
        clipped = least(greatest(residual, lit(-threshold)), lit(threshold))
        inlier = (F.abs(residual) <= threshold).cast("double")
        return array(
            *map(
                F.sum,
                [
                    clipped * (residual - clipped / 2),
                    clipped,
                    clipped * x,
                    inlier,
                    inlier * x,
                    inlier * x * x,
                ],
            )
        )

    totals = points.agg(
        *[build_aggregates(*correction.tolist()) for correction in corrections]
    ).first()
    return [
        _CandidateStep(
            correction,
            loss,
            np.array([clipped_sum, clipped_x_sum]),
            np.array([[n, sum_x], [sum_x, sum_xx]]),
        )
        for correction, (loss, clipped_sum, clipped_x_sum, n, sum_x, sum_xx) in zip(
            corrections, totals, strict=True
        )
    ]
