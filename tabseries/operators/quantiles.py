"""Exact quantiles, box plots and descriptive statistics for groups of any size.

Spark's `percentile` collects all distinct values of a group in one task. This module computes
value counts first. Unless that table is small, it is sorted into range partitions (slices), and
values are ranked only within the slices that contain a target position.

Quantiles are interpolated linearly at the zero-based position p(n-1) of the sorted values.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    floor,
    isnotnull,
    percentile,
    percentile_approx,
    sqrt,
    stddev_samp,
    try_divide,
    when,
)

from tabseries.frames import ColumnOrName, literal_frame, alias_columns
from tabseries.functions.numbers import finite_or_null
from tabseries.operators.joins import lookup_join
from tabseries.operators.ordering import SLICE, sorted_slices
from tabseries.workspace import fits_broadcast_threshold, reuse

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
WHISKER_IQR_MULTIPLIER = 1.5

# Skip range partitioning for counts within this share of the broadcast threshold (2 MB by default).
_SINGLE_TASK_SHARE = 0.2


def exact_quantiles(
    df: DataFrame,
    value_col: str,
    by: Sequence[str],
    probabilities: Mapping[str, float] = QUARTILES,
    weight: str | None = None,
) -> DataFrame:
    """Return each group's finite value count `n` and one quantile column per named probability.

    `weight` names a frequency weight column. Rows with a null in `by` and groups with no finite
    values are dropped.
    """
    counts = _counts_with_quantiles(df, value_col, by, probabilities, weight)
    return counts.select(*by, "n", *probabilities).filter(col("n") > 0).distinct()


def box_stats(
    df: DataFrame, value_col: str, by: Sequence[str], weight: str | None = None
) -> DataFrame:
    """Return each group's count, quartiles, whiskers (1.5 IQR rule) and outlier count."""
    margin = WHISKER_IQR_MULTIPLIER * (col("q3") - col("q1"))
    is_inlier = col("_value").between(col("q1") - margin, col("q3") + margin)
    return (
        _counts_with_quantiles(df, value_col, by, QUARTILES, weight)
        .filter(isnotnull("_value"))
        .groupBy(*by, "n", *QUARTILES)
        .agg(
            F.min(when(is_inlier, col("_value"))).alias("whisker_low"),
            F.max(when(is_inlier, col("_value"))).alias("whisker_high"),
            F.sum(when(is_inlier, 0).otherwise(col("_count"))).alias("outliers"),
        )
    )


def describe(df: DataFrame, value_col: str, by: Sequence[str]) -> DataFrame:
    """Return each group's n (0 if it has no values), mean, sample std, min, quartiles and max."""
    raw_sum_squares = F.sum(col("_count") * (col("_value") - col("mean")) ** 2)
    sum_squares = when(F.min("_value") == F.max("_value"), 0.0).otherwise(
        raw_sum_squares
    )
    return (
        _counts_with_quantiles(df, value_col, by, QUARTILES, None)
        .groupBy(*by, "n", "mean", *QUARTILES)
        .agg(
            sqrt(try_divide(sum_squares, col("n") - 1)).alias("std"),
            F.min("_value").alias("min"),
            F.max("_value").alias("max"),
        )
        .select(*by, "n", "mean", "std", "min", *QUARTILES, "max")
        .fillna({"n": 0})
    )


def describe_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Apply `describe` to each numeric column, returning one row per `column_name`."""
    unpivoted = df.unpivot([], list(columns), "column_name", "value")
    names_df = literal_frame(df.sparkSession, zip(columns), "column_name string")
    stats = describe(unpivoted, "value", ["column_name"])
    return names_df.join(stats, "column_name", "left").fillna({"n": 0})


def bounded_group_aggregates(value: ColumnOrName) -> dict[str, Column]:
    """Return the `describe` statistics as plain aggregates, for groups known to fit in one task."""
    quartiles = percentile(value, list(QUARTILES.values()))
    stddev = stddev_samp(value)
    return {
        "mean": avg(value),
        "std": when(F.min(value) == F.max(value), stddev * 0).otherwise(stddev),
        "min": F.min(value),
        **{name: quartiles[index] for index, name in enumerate(QUARTILES)},
        "max": F.max(value),
    }


def approximate_quartiles(
    df: DataFrame, value_col: str, by: Sequence[str], relative_error: float = 0.002
) -> DataFrame:
    """Return each group's exact n, min and max, and quartiles within `relative_error * n` ranks.

    Runs in a single pass and shuffles only one sketch per group and task.
    """
    finite_df = df.select(*by, finite_or_null(value_col).alias(value_col)).dropna()
    quartiles = percentile_approx(
        value_col, list(QUARTILES.values()), int(1 / relative_error)
    )
    return finite_df.groupBy(*by).agg(
        F.count("*").alias("n"),
        F.min(value_col).alias("min"),
        *(quartiles[index].alias(name) for index, name in enumerate(QUARTILES)),
        F.max(value_col).alias("max"),
    )


def _counts_with_quantiles(
    df: DataFrame,
    value_col: str,
    by: Sequence[str],
    probabilities: Mapping[str, float],
    weight: str | None,
) -> DataFrame:
    """Return the `_count` per group and `_value`, with the group's `n`, `mean` and quantiles."""
    grouped = df.dropna(subset=list(by)).groupBy(
        *by, finite_or_null(value_col).alias("_value")
    )
    count = F.sum(weight) if weight else F.count("*")
    counts = reuse(grouped.agg(count.alias("_count")), "value-counts")
    if fits_broadcast_threshold(counts, _SINGLE_TASK_SHARE):
        return _with_quantiles_by_window(counts, by, probabilities)
    sliced = sorted_slices(counts.filter(isnotnull("_value")), [*by, "_value"])
    return lookup_join(
        counts, _quantiles_by_slices(sliced, by, probabilities), by, "left"
    )


def _with_quantiles_by_window(
    counts: DataFrame, by: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    window = Window.partitionBy(*by)
    n = F.sum(when(isnotnull("_value"), col("_count"))).over(window)
    summary = {
        "n": n,
        "mean": try_divide(F.sum(col("_count") * col("_value")).over(window), n),
        "_all": percentile("_value", list(probabilities.values()), col("_count")).over(
            window
        ),
    }
    quantiles = {name: col("_all")[index] for index, name in enumerate(probabilities)}
    return counts.withColumns(summary).withColumns(quantiles).drop("_all")


def _quantiles_by_slices(
    counts: DataFrame, by: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Compute each group's `n`, `mean` and named quantiles from range-partitioned value counts."""
    positions = {name: p * (col("n") - 1) for name, p in probabilities.items()}
    ranks = [
        round_fn(position)
        for position in positions.values()
        for round_fn in (floor, ceil)
    ]

    def contains_rank(rank: Column, end_col: str, count_col: str) -> Column:
        return (col(end_col) - col(count_col) <= rank) & (rank < col(end_col))

    def get_value_at(rank: Column) -> Column:
        return F.max(when(contains_rank(rank, "_end", "_count"), col("_value")))

    def interpolate(position: Column) -> Column:
        low = get_value_at(floor(position))
        high = get_value_at(ceil(position))
        return low + (high - low) * (position - floor(position))

    has_target_rank = reduce(
        or_, (contains_rank(rank, "_slice_end", "_held") for rank in ranks)
    )
    target_slices = _slice_offsets(counts, by).filter(has_target_rank)
    slice_window = Window.partitionBy(*by, SLICE).orderBy("_value")
    running_count = F.sum("_count").over(
        slice_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        lookup_join(counts, target_slices, [*by, SLICE])
        .withColumn("_end", col("_slice_end") - col("_held") + running_count)
        .groupBy(*by, "n", "mean")
        .agg(
            *alias_columns(
                {name: interpolate(position) for name, position in positions.items()}
            )
        )
    )


def _slice_offsets(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the value count and end offset per group and slice, with group `n` and `mean`."""
    running_window = Window.partitionBy(*by).orderBy(SLICE)
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    totals = counts.groupBy(*by, SLICE).agg(
        F.sum("_count").alias("_held"),
        F.sum(col("_count") * col("_value")).alias("_sum"),
    )
    return totals.withColumns(
        {
            "_slice_end": F.sum("_held").over(running_window),
            "n": F.sum("_held").over(full_window),
            "mean": try_divide(
                F.sum("_sum").over(full_window), F.sum("_held").over(full_window)
            ),
        }
    )
