"""Pearson correlations over pairwise complete rows, in one pass for any number of columns.

Using one Spark aggregate per column pair exceeds codegen limits at about ten columns. Instead,
each Arrow batch is reduced to central moments with NumPy, which are then merged across partitions.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from itertools import combinations_with_replacement, product

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, broadcast, col, lit, when

from tabseries.frames import literal_frame

# Pickle by value so executors can run this module's functions without the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MOMENTS = (
    "n",
    "mean_x",
    "mean_y",
    "xx",
    "yy",
    "xy",
    "min_x",
    "min_y",
    "max_x",
    "max_y",
)
_MOMENTS_DDL = "pair long, " + ", ".join(f"{name} double" for name in _MOMENTS)
_EMPTY_MOMENTS = (0, 0, 0, 0, 0, 0, np.inf, np.inf, -np.inf, -np.inf)


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per ordered pair (`feature_a`, `feature_b`), including the diagonal.

    `n` counts rows where both are finite. `correlation` is null if either is constant on those rows.
    """
    numeric_df = df.select(*(col(name).cast("double") for name in columns))
    correlations_df = (
        numeric_df.mapInArrow(_partition_moments, _MOMENTS_DDL)
        .groupBy("pair")
        .applyInArrow(_pair_correlation, "pair long, n long, correlation double")
    )
    pair_ids = {frozenset(pair): i for i, pair in enumerate(_pairs(columns))}
    cells = [(a, b, pair_ids[frozenset((a, b))]) for a, b in product(columns, repeat=2)]
    matrix_df = literal_frame(
        df.sparkSession, cells, "feature_a string, feature_b string, pair long"
    )
    # Safe to broadcast: `correlations_df` has one row per column pair, regardless of input size.
    return (
        matrix_df.join(broadcast(correlations_df), "pair", "left")
        .drop("pair")
        .fillna({"n": 0})
    )


def collinear_features(
    df: DataFrame, columns: Sequence[str], threshold: float
) -> DataFrame:
    """Return each column pair once; `drop_feature` is the first if |correlation| > `threshold`."""
    column_names = lit(list(columns))
    feature_a = col("feature_a")
    feature_b = col("feature_b")
    return (
        correlation_matrix(df, columns)
        .filter(
            array_position(column_names, feature_a)
            < array_position(column_names, feature_b)
        )
        .withColumn("drop_feature", when(F.abs("correlation") > threshold, feature_a))
    )


def _pairs(items: Sequence) -> Iterator[tuple]:
    return combinations_with_replacement(items, 2)


def _partition_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reduce a partition to one row of moments per column pair."""
    acc = None
    for batch in batches:
        columns = [column.to_numpy(zero_copy_only=False) for column in batch.columns]
        moments = np.array(
            [_compute_moments(x, y) for x, y in _pairs(columns)], dtype=float
        ).T
        acc = (
            moments
            if acc is None
            else _merge_moments(np.stack([acc, moments], axis=-1))
        )
    if acc is not None:
        yield pa.record_batch(
            {"pair": np.arange(acc.shape[1]), **dict(zip(_MOMENTS, acc))}
        )


def _compute_moments(x: np.ndarray, y: np.ndarray) -> tuple:
    finite_mask = np.isfinite(x) & np.isfinite(y)
    if not finite_mask.any():
        return _EMPTY_MOMENTS
    x, y = x[finite_mask], y[finite_mask]
    means = x.mean(), y.mean()
    dx, dy = x - means[0], y - means[1]
    comoments = (dx * dx).sum(), (dy * dy).sum(), (dx * dy).sum()
    return len(x), *means, *comoments, x.min(), y.min(), x.max(), y.max()


def _merge_moments(parts: np.ndarray) -> np.ndarray:
    """Combine moments along the last axis (Chan, Golub and LeVeque, 1979)."""
    n = parts[0]
    means = parts[1:3]
    comoments = parts[3:6]
    mins = parts[6:8]
    maxs = parts[8:]
    total_count = n.sum(-1)
    merged_means = (n * means).sum(-1) / np.maximum(total_count, 1)
    dx, dy = means - merged_means[..., None]
    merged_comoments = (comoments + n * np.stack([dx * dx, dy * dy, dx * dy])).sum(-1)
    return np.concatenate(
        [total_count[None], merged_means, merged_comoments, mins.min(-1), maxs.max(-1)]
    )


def _pair_correlation(parts: pa.Table) -> pa.Table:
    """Compute a column pair's correlation from its partial moments (one row per partition)."""
    moments = _merge_moments(np.stack([parts[name].to_numpy() for name in _MOMENTS]))
    n, _, _, xx, yy, xy, min_x, min_y, max_x, max_y = moments
    is_defined = min_x < max_x and min_y < max_y
    correlation = np.clip(xy / np.sqrt(xx) / np.sqrt(yy), -1, 1) if is_defined else None
    return pa.table(
        {
            "pair": parts["pair"][:1],
            "n": [int(n)],
            "correlation": pa.array([correlation], pa.float64()),
        }
    )
