"""Aggregate expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    count,
    count_if,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    isnotnull,
    isnull,
    least,
    lit,
    try_divide,
    when,
    xxhash64,
)

from tabseries.frames import ColumnOrName


def fraction_where(condition: Column) -> Column:
    """Return the fraction of rows matching `condition`; nulls count only in the denominator."""
    return try_divide(count_if(condition), count("*"))


def null_count(value: ColumnOrName) -> Column:
    return count_if(isnull(value))


def varies(value: ColumnOrName) -> Column:
    """Return whether the column has at least two distinct non-null values.

    Variance is unreliable here: merging partial aggregates can make it nonzero for a constant.
    """
    return coalesce(F.min(value) < F.max(value), lit(False))


def mean_within_range(value: ColumnOrName) -> Column:
    """Return the mean clamped to [min, max], avoiding rounding error on constant columns."""
    return least(greatest(avg(value), F.min(value)), F.max(value))


def estimate_distinct_count(value: ColumnOrName, bucket_bits: int = 14) -> Column:
    """Estimate the distinct non-null count with HyperLogLog (0.8% standard error by default).

    At this precision `approx_count_distinct` needs over a thousand buffer columns; this needs one.
    """
    hashed = when(isnotnull(value), xxhash64(value))
    return hll_sketch_estimate(hll_sketch_agg(hashed, bucket_bits))
