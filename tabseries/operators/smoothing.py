"""Robust locally weighted regression, LOWESS (Cleveland, 1979), on discrete axes.

Spark aggregates the rows to counts per distinct point. Smoothing each series from those counts
gives the same result as using the raw rows. This suits axes such as years and ages, whose
cardinality does not grow with the table; bin a continuous axis first.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tabseries.operators.frequencies import value_counts

# Pickle this module by value so executors can run its UDFs without the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DEFAULT_SPAN = Fraction(2, 3)
_OUTLIER_MAD_MULTIPLIER = 6
_PERFECT_FIT_TOLERANCE = 1e-9


def lowess(
    df: DataFrame,
    x: str,
    y: str,
    by: Sequence[str],
    span: Fraction = DEFAULT_SPAN,
    robust_iterations: int = 3,
) -> DataFrame:
    """Return the row count `n` and `smoothed` value of `y` per series `by` and distinct `x`.

    Each value is a tricube-weighted linear fit over the nearest `span` fraction of the series'
    rows. Each robustness iteration downweights rows by their residuals and refits.
    """
    key_cols = [*by, x]

    def smooth_group(points: pa.Table) -> pa.Table:
        points = points.sort_by([(x, "ascending"), (y, "ascending")])
        xs, ys, counts = (
            points[name].to_numpy().astype(float) for name in (x, y, "_count")
        )
        grid, first_idx, grid_idx = np.unique(
            xs, return_index=True, return_inverse=True
        )
        smoothed = _robust_fit(grid, grid_idx, ys, counts, span, robust_iterations)
        result = points.select(key_cols).take(first_idx)
        result = result.append_column(
            "n", pa.array(np.bincount(grid_idx, counts).astype(np.int64))
        )
        return result.append_column("smoothed", pa.array(smoothed))

    schema = StructType([df.schema[name] for name in key_cols])
    schema = schema.add("n", "long").add("smoothed", "double")
    return (
        value_counts(df, [*key_cols, y], "_count")
        .groupBy(*by)
        .applyInArrow(smooth_group, schema)
    )


def _robust_fit(
    grid: np.ndarray,
    grid_idx: np.ndarray,
    ys: np.ndarray,
    counts: np.ndarray,
    span: Fraction,
    robust_iterations: int,
) -> np.ndarray:
    """Return smoothed values on `grid` for points `(grid[grid_idx], ys)` weighted by `counts`."""
    grid_counts = np.bincount(grid_idx, counts)
    total_rows = int(counts.sum())
    num_neighbours = max(1, int(span * total_rows))
    bandwidths = [
        _nth_smallest(np.abs(grid - x0), grid_counts, num_neighbours) for x0 in grid
    ]
    median_ranks = np.array([(total_rows + 1) // 2, total_rows // 2 + 1])

    def fit(weights: np.ndarray, previous_fit: np.ndarray) -> np.ndarray:
        grid_weights = np.bincount(grid_idx, weights)
        means = np.bincount(grid_idx, weights * ys) / np.where(
            grid_weights > 0, grid_weights, 1
        )
        fitted = [
            _local_linear_fit(grid - x0, means, grid_weights, bw)
            for x0, bw in zip(grid, bandwidths)
        ]
        return np.where(np.isnan(fitted), previous_fit, fitted)

    smoothed = fit(counts, np.full(len(grid), np.nan))
    for _ in range(robust_iterations):
        residuals = np.abs(ys - smoothed[grid_idx])
        median_residual = _nth_smallest(residuals, counts, median_ranks).mean()
        if median_residual < _PERFECT_FIT_TOLERANCE:
            break
        scaled_residuals = np.minimum(
            residuals / (_OUTLIER_MAD_MULTIPLIER * median_residual), 1
        )
        smoothed = fit(counts * (1 - scaled_residuals**2) ** 2, smoothed)
    return smoothed


def _nth_smallest(
    values: np.ndarray, counts: np.ndarray, n: int | np.ndarray
) -> np.ndarray:
    order = np.argsort(values)
    return values[order][np.searchsorted(np.cumsum(counts[order]), n)]


def _local_linear_fit(
    offsets: np.ndarray, ys: np.ndarray, grid_weights: np.ndarray, bandwidth: float
) -> float:
    """Evaluate the weighted least-squares line at offset 0, or return NaN if all weights are 0."""
    kernel = (
        (1 - np.minimum(np.abs(offsets) / bandwidth, 1) ** 3) ** 3
        if bandwidth
        else offsets == 0
    )
    weights = grid_weights * kernel
    if not weights.any():
        return np.nan
    x_mean = np.average(offsets, weights=weights)
    y_mean = np.average(ys, weights=weights)
    if np.count_nonzero(weights) == 1:
        return y_mean
    x_centred = offsets - x_mean
    slope = (weights * x_centred * (ys - y_mean)).sum() / (weights * x_centred**2).sum()
    return y_mean - slope * x_mean
