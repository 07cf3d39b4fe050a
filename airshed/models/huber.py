"""Linear regression under the Huber loss with a fixed threshold.

MLlib's Huber option also estimates a scale, and its result depends on where its optimiser stops.
This implementation takes damped Newton steps until convergence. Each step is one aggregation over
the rows, which returns a gradient and a Hessian whose size depends only on the number of features.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    greatest,
    least,
    lit,
    when,
    zip_with,
)

from airshed.errors import ConvergenceError
from airshed.workspace import cached

_MAX_STEPS = 200
# Relative tolerance for comparing losses, allowing for floating-point summation order.
_LOSS_TOLERANCE = 1e-11


class _LossEvaluation(NamedTuple):
    loss: float
    descent: np.ndarray
    curvature: np.ndarray


def fit_huber(
    df: DataFrame,
    features: Sequence[Column],
    label: Column,
    threshold: float,
    weight: Column | None = None,
    tolerance: float = 1e-9,
) -> list[float]:
    """Return the coefficients that minimise the total Huber loss, or zeros if ``df`` is empty.

    The loss is half the squared residual up to ``threshold`` and linear beyond it. Include a
    constant feature to fit an intercept.
    """
    examples = df.select(
        array(*[feature.cast("double") for feature in features]).alias("x"),
        label.alias("y"),
        (lit(1) if weight is None else weight).cast("double").alias("weight"),
    )
    with cached(examples):
        return _minimise(examples, len(features), threshold, tolerance).tolist()


def linear_prediction(
    features: Sequence[Column], coefficients: Sequence[float]
) -> Column:
    """Return the dot product of ``features`` and ``coefficients`` for each row."""
    return sum(feature * c for feature, c in zip(features, coefficients, strict=True))


def _minimise(
    examples: DataFrame, dim: int, threshold: float, tolerance: float
) -> np.ndarray:
    """Minimise the loss by interpolating between reweighted least squares and Newton's method.

    At damping 1, a step always lowers the loss but convergence is slow. Near 0 it is fast, but
    can overshoot, since outliers then contribute nothing to the Hessian.
    """
    coefficients, damping = np.zeros(dim), 1.0
    current = _evaluate_loss(examples, coefficients, threshold, damping)
    for _ in range(_MAX_STEPS):
        step = _solve_step(current.curvature, current.descent)
        if np.all(np.abs(step) <= tolerance * (1 + np.abs(coefficients))):
            return coefficients + step
        trial = _evaluate_loss(examples, coefficients + step, threshold, damping / 30)
        if trial.loss <= current.loss + _LOSS_TOLERANCE * abs(current.loss):
            coefficients = coefficients + step
            damping = damping / 30
            current = trial
        else:
            damping = min(1.0, max(damping * 10, 1e-4))
            current = _evaluate_loss(examples, coefficients, threshold, damping)
    raise ConvergenceError(f"The Huber fit did not settle within {_MAX_STEPS} steps.")


def _evaluate_loss(
    examples: DataFrame, coefficients: np.ndarray, threshold: float, damping: float
) -> _LossEvaluation:
    dim = len(coefficients)
    terms = zip_with(
        "x", lit(coefficients.tolist()), lambda x, coefficient: x * coefficient
    )
    label, fitted = col("y"), col("fitted")
    residual = label - fitted

    def clip(error: Column) -> Column:
        return greatest(lit(-threshold), least(error, lit(threshold)))

    def huber_loss(error: Column) -> Column:
        return clip(error) * (error - clip(error) / 2)

    # Compute the loss relative to predicting zero, in a form where extreme labels cancel out.
    # Otherwise one outlier would cause the differences from all other rows to be lost to rounding.
    loss = when(clip(residual) == clip(label), -clip(label) * fitted).otherwise(
        huber_loss(residual) - huber_loss(label)
    )
    hess = when(
        F.abs(residual) > threshold, damping * threshold / F.abs(residual)
    ).otherwise(1.0)
    loss_exprs = {"loss": loss, "pull": clip(residual), "bend": hess}
    scored = examples.withColumn(
        "fitted", aggregate(terms, lit(0.0), lambda acc, term: acc + term)
    ).withColumns({name: col("weight") * expr for name, expr in loss_exprs.items()})
    upper_indices = np.triu_indices(dim)
    sums = scored.selectExpr(
        "sum(loss)",
        *[f"sum(pull * x[{i}])" for i in range(dim)],
        *[f"sum(bend * x[{i}] * x[{j}])" for i, j in zip(*upper_indices, strict=True)],
    ).first()
    totals = np.array([total or 0.0 for total in sums])
    hessian = np.zeros((dim, dim))
    hessian[upper_indices] = hessian.T[upper_indices] = totals[1 + dim :]
    return _LossEvaluation(totals[0], totals[1 : 1 + dim], hessian)


def _solve_step(hessian: np.ndarray, neg_gradient: np.ndarray) -> np.ndarray:
    """Solve for the Newton step, tolerating poorly scaled features and a singular Hessian."""
    scale = np.sqrt(np.diag(hessian))
    scale[scale == 0] = 1
    return (
        np.linalg.lstsq(hessian / np.outer(scale, scale), neg_gradient / scale, 1e-12)[
            0
        ]
        / scale
    )
