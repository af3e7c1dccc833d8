"""Least-squares fit of linear weights, no intercept, from distributed sums.

The normal equations need only ``X^T X`` (d x d) and ``X^T y`` (d values), which
Spark computes as one partial-then-final aggregate over all rows; only those
d*(d+1) numbers reach the driver, whatever the number of rows.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def normal_equations(rows: DataFrame, x_col: str, y_col: str, width: int) -> tuple[np.ndarray, np.ndarray]:
    """``(X^T X, X^T y)`` of an ``array<double>`` column and a target column."""
    x = [F.get(F.col(x_col), i) for i in range(width)]
    y = F.col(y_col).cast("double")
    aggs = [F.sum(x[i] * x[j]).alias(f"xx_{i}_{j}") for i in range(width) for j in range(i, width)]
    aggs += [F.sum(x[i] * y).alias(f"xy_{i}") for i in range(width)]
    row = rows.agg(*aggs).first()
    xtx = np.zeros((width, width))
    for i in range(width):
        for j in range(i, width):
            v = row[f"xx_{i}_{j}"] or 0.0
            xtx[i, j] = xtx[j, i] = v
    xty = np.array([row[f"xy_{i}"] or 0.0 for i in range(width)])
    return xtx, xty


def fit_linear_weights(rows: DataFrame, x_col: str = "features", y_col: str = "total", width: int = 7) -> list[float]:
    """Weights minimising the squared error of ``y ~ w . x`` without intercept;
    the minimum-norm solution when the features are rank deficient."""
    xtx, xty = normal_equations(rows, x_col, y_col, width)
    w, *_ = np.linalg.lstsq(xtx, xty, rcond=None)
    return [float(v) for v in w]


def weights_frame(spark: SparkSession, weights: list[float]) -> DataFrame:
    """Weights as ``(slot int, weight double)`` rows."""
    return spark.createDataFrame([(i, float(w)) for i, w in enumerate(weights)], "slot int, weight double")
