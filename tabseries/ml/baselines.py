"""Nearest-centroid classifier: a training-free baseline that predicts the nearest class mean."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    asc,
    broadcast,
    col,
    desc,
    lit,
    struct,
    when,
)

from tabseries.operators.ordering import SLICE, sorted_slices

MAX_INLINED_CLASSES = 50


def predict_nearest_mean(
    counts: DataFrame, label: str, value: str, weight: str, name: str = "predicted"
) -> DataFrame:
    """Predict the label whose mean `value` is nearest to each row's; ties go to the lowest label.

    `counts` has one row per (non-null label, finite value) pair, with its record count in `weight`.
    """
    means = counts.groupBy(label).agg(
        (F.sum(col(value) * col(weight)) / F.sum(weight)).alias(value)
    )
    collected_means = means.limit(MAX_INLINED_CLASSES + 1).collect()
    if not 0 < len(collected_means) <= MAX_INLINED_CLASSES:
        return _predict_nearest_by_sort(counts, means, label, value, name)
    centroids = [_centre(lit(row[value]), lit(row[label])) for row in collected_means]
    return counts.withColumn(name, _nearest(col(value), centroids))


def _centre(mean: Column, label: Column) -> Column:
    return struct(mean.alias("mean"), label.alias("label"))


def _nearest(value: Column, centroids: list[Column]) -> Column:
    distances = [
        when(
            centroid.isNotNull(),
            _centre(F.abs(value - centroid["mean"]), centroid["label"]),
        )
        for centroid in centroids
    ]
    return array_min(array(*distances))["label"]


def _predict_nearest_by_sort(
    counts: DataFrame, means: DataFrame, label: str, value: str, name: str
) -> DataFrame:
    """Sort rows and means together, and compare each row with the mean on either side of it."""
    centroids = means.groupBy(value).agg(
        F.min(_centre(col(value), col(label))).alias("_centre")
    )
    sliced = sorted_slices(
        counts.unionByName(centroids, allowMissingColumns=True), [value]
    )

    # The nearest centroid may be in another slice. This lookup table has one row per slice.
    adjacent_centroids = (
        sliced.groupBy(SLICE)
        .agg(F.min("_centre").alias("first"), F.max("_centre").alias("last"))
        .select(
            SLICE,
            F.max("last").over(_preceding_rows_window(asc(SLICE))).alias("_before"),
            F.min("first").over(_preceding_rows_window(desc(SLICE))).alias("_after"),
        )
    )
    within_slice_cols = {
        "_below": F.max("_centre").over(Window.partitionBy(SLICE).orderBy(asc(value))),
        "_above": F.min("_centre").over(Window.partitionBy(SLICE).orderBy(desc(value))),
    }
    neighbours = [col(side) for side in ("_before", "_below", "_above", "_after")]
    return (
        sliced.withColumns(within_slice_cols)
        .filter(col("_centre").isNull())
        .join(broadcast(adjacent_centroids), SLICE)
        .select(*counts.columns, _nearest(col(value), neighbours).alias(name))
    )


def _preceding_rows_window(order_by: Column) -> Window:
    return Window.orderBy(order_by).rowsBetween(Window.unboundedPreceding, -1)
