"""Logistic regression using Newton's method, for models with few features.

Spark ML's solver takes dozens of passes over the data and stops about seven digits short of the
optimum. With few features the Hessian is cheap to aggregate alongside the gradient, and Newton's
method converges to double precision in fewer than ten passes.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

MAX_ITERATIONS = 100
# Convergence is quadratic, so the error left after a step this small is about its square.
STEP_TOLERANCE = 1e-6


def fit_logistic(
    train_df: DataFrame, label: Column, weight: Column, features: Sequence[Column]
) -> list[float]:
    """Fit an L2-regularised logistic regression and return ``[intercept, *coefficients]``.

    Minimises the weighted sum of log losses plus half the sum of the squared coefficients.
    """
    columns = (label, weight, lit(1), *features)
    input_df = train_df.select(
        *(c.cast("double").alias(f"c{i}") for i, c in enumerate(columns))
    )
    penalty = np.diag([0.0] + [1.0] * len(features))
    best_coefs = np.zeros(len(penalty))
    step = np.zeros(len(penalty))
    best_loss = np.inf
    for _ in range(MAX_ITERATIONS):
        trial_coefs = best_coefs + step
        loss, gradient, hessian = _aggregate_loss_and_derivatives(input_df, trial_coefs)
        loss += trial_coefs @ penalty @ trial_coefs / 2
        if loss > best_loss and not np.isclose(loss, best_loss, rtol=1e-10):
            step /= 2
            continue
        best_coefs, best_loss = trial_coefs, loss
        step = -np.linalg.solve(hessian + penalty, gradient + penalty @ best_coefs)
        if np.abs(step).max() < STEP_TOLERANCE:
            return (best_coefs + step).tolist()
    raise ArithmeticError(
        f"The logistic regression did not converge in {MAX_ITERATIONS} passes"
    )


def _aggregate_loss_and_derivatives(
    df: DataFrame, coefficients: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Sum the log loss, gradient and Hessian within each partition, then across partitions."""
    n_coefs = len(coefficients)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(1 + n_coefs + n_coefs**2)
        for batch in batches:
            values = np.column_stack(batch.columns)
            label = values[:, 0]
            weight = values[:, 1]
            x = values[:, 2:]
            log_odds = x @ coefficients
            softplus = np.logaddexp(0, log_odds)
            p = np.exp(log_odds - softplus)
            loss = weight @ (softplus - label * log_odds)
            gradient = (weight * (p - label)) @ x
            sums += np.r_[loss, gradient, ((x.T * (weight * p * (1 - p))) @ x).ravel()]
        yield pa.record_batch({"position": np.arange(len(sums)), "part": sums})

    partial_sums_df = df.mapInArrow(sum_partition, "position bigint, part double")
    totals = np.array(
        [
            total
            for _, total in sorted(
                partial_sums_df.groupBy("position").sum("part").collect()
            )
        ]
    )
    return (
        totals[0],
        totals[1 : 1 + n_coefs],
        totals[1 + n_coefs :].reshape(n_coefs, n_coefs),
    )
