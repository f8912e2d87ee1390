"""Linear model utilities whose results are independent of data partitioning."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Floating-point sums vary in their last digits depending on row order. Rounding each fitted
# parameter to this many decimals removes that noise.
DECIMALS = 6


def weighted_sum(weights: Mapping[str, float]) -> Column:
    """Return the weighted sum of the named columns."""
    terms = (f"{weight:.{DECIMALS}f}D * {name}" for name, weight in weights.items())
    return F.expr(" + ".join(terms))


def standardize_columns(df: DataFrame, columns: Sequence[str]) -> list[Column]:
    """Return a z-score expression for each column. Constant columns map to 0."""
    stats = df.agg(
        *(F.struct(F.avg(name), F.stddev_pop(name)) for name in columns)
    ).first()
    z_scores = []
    for name, column_stats in zip(columns, stats):
        mean, stddev = (round(value or 0.0, 2 * DECIMALS) for value in column_stats)
        z_scores.append((F.col(name) - mean) / stddev if stddev else F.lit(0.0))
    return z_scores


def fit_lad_regression(
    train_df: DataFrame,
    label: str,
    initial_weights: Mapping[str, float],
    epsilon: float,
    iterations: int = 3,
) -> dict[str, float]:
    """Fit a least absolute deviations regression, with ``importance`` as the sample weight.

    Runs iteratively reweighted least squares from ``initial_weights``, one aggregation per
    iteration. Each sample is weighted by the inverse of its absolute residual, with the residual
    floored at ``epsilon``. Weights are not updated in directions the data leaves undetermined.
    """
    weights = dict(initial_weights)
    for _ in range(iterations):
        residuals = train_df.withColumn("error", F.col(label) - weighted_sum(weights))
        moments = (
            f"sum(importance * {row} * {column} / greatest(abs(error), {epsilon}D))"
            for row in weights
            for column in (*weights, "error")
        )
        sums = np.array(
            [value or 0.0 for value in residuals.selectExpr(*moments).first()]
        )
        system = sums.reshape(len(weights), -1)
        steps = np.linalg.lstsq(system[:, :-1], system[:, -1], rcond=1e-9)[0]
        weights = {
            name: round(weight + float(step), DECIMALS)
            for (name, weight), step in zip(weights.items(), steps)
        }
    return weights
