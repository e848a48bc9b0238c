"""Imputation, scaling and log transforms, fitted on one DataFrame and applied as column expressions.

MLlib's scalers are not used because they divide by the sample standard deviation, map a constant
column to 0.5, and operate on vectors, which cannot contain nulls.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    lit,
    log1p,
    min_by,
    stddev_pop,
    struct,
)

from tabseries.concurrency import run_concurrently
from tabseries.frames import aggregate_rows, literal_frame
from tabseries.functions.aggregates import mean_within_range
from tabseries.ml.encoding import Vocabulary
from tabseries.operators.profiling import category_profile

ScalingMethod = Literal["standard", "minmax"]

# Whole-stage codegen supports at most 100 aggregation buffer fields, and each column needs seven.
_COLUMNS_PER_PASS = 10


@dataclass(frozen=True)
class Imputer:
    """Per-column fill values; None for columns with no non-null training values."""

    means: Mapping[str, float | None]
    modes: Mapping[str, str | None]

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        numeric_cols: Sequence[str],
        categorical_cols: Sequence[str],
    ) -> Imputer:
        """Compute numeric means and categorical modes, breaking ties by the lowest level."""

        def compute_means() -> dict[str, float | None]:
            means_row = (
                train_df.agg(*map(mean_within_range, numeric_cols)).first()
                if numeric_cols
                else []
            )
            return dict(zip(numeric_cols, means_row))

        def compute_modes() -> dict[str, str | None]:
            profile = (
                category_profile(train_df, categorical_cols).collect()
                if categorical_cols
                else []
            )
            return {row["column_name"]: row["top_level"] for row in profile}

        return cls(
            *run_concurrently(train_df.sparkSession, compute_means, compute_modes)
        )

    @classmethod
    def from_fitted(cls, scaler: Scaler, vocabulary: Vocabulary) -> Imputer:
        """Build an imputer from a scaler and vocabulary fitted on the same rows, avoiding a rescan."""
        means = {
            name: stats.mean and min(max(stats.mean, stats.min), stats.max)
            for name, stats in scaler.spreads.items()
        }
        mode_expr = min_by("level", struct(-col("n"), "level"))
        modes = vocabulary.levels.groupBy("column_name").agg(mode_expr).collect()
        return cls(means, dict.fromkeys(vocabulary.sizes) | dict(modes))

    def apply(self, df: DataFrame) -> DataFrame:
        fill_values = {**self.means, **self.modes}
        return df.withColumns(
            {name: coalesce(name, lit(fill_values[name])) for name in fill_values}
        )

    def table(self, spark: SparkSession) -> DataFrame:
        rows = [(name, mean, None) for name, mean in self.means.items()]
        rows += [(name, None, mode) for name, mode in self.modes.items()]
        return literal_frame(spark, rows, "field string, mean double, mode string")


class ColumnStats(NamedTuple):
    mean: float | None
    deviation: float | None
    min: float | None
    max: float | None


@dataclass(frozen=True)
class Scaler:
    """Scales to zero mean and unit population variance ('standard'), or to [0, 1] ('minmax').

    Columns that were constant in training are only shifted. Out-of-range values are not clipped.
    """

    method: ScalingMethod
    spreads: Mapping[str, ColumnStats]

    @classmethod
    def fit(
        cls, train_df: DataFrame, columns: Sequence[str], method: ScalingMethod
    ) -> Scaler:
        if method not in ("standard", "minmax"):
            raise ValueError(f"method must be 'standard' or 'minmax', not {method!r}")

        def build_stats_exprs(value: Column) -> dict[str, Column]:
            stats = avg(value), stddev_pop(value), F.min(value), F.max(value)
            return dict(zip(ColumnStats._fields, stats))

        stats_rows = []
        for start in range(0, len(columns), _COLUMNS_PER_PASS):
            batch_cols = columns[start : start + _COLUMNS_PER_PASS]
            agg_exprs = {
                name: build_stats_exprs(col(name).cast("double")) for name in batch_cols
            }
            stats_rows += aggregate_rows(train_df, "field", agg_exprs).collect()
        return cls(method, {name: ColumnStats(*stats) for name, *stats in stats_rows})

    def apply(self, df: DataFrame) -> DataFrame:
        return df.withColumns({name: self._scaled(name) for name in self.spreads})

    def table(self, spark: SparkSession) -> DataFrame:
        rows = [(name, *stats) for name, stats in self.spreads.items()]
        ddl = "field string, mean double, deviation double, min double, max double"
        return literal_frame(spark, rows, ddl)

    def _scaled(self, name: str) -> Column:
        value = col(name).cast("double")
        stats = self.spreads[name]
        if stats.min == stats.max:
            return value - lit(stats.min)
        if self.method == "standard":
            return (value - stats.mean) / stats.deviation
        return (value - stats.min) / (stats.max - stats.min)


def find_columns_with_negatives(df: DataFrame, columns: Sequence[str]) -> list[str]:
    min_values = df.agg(*map(F.min, columns)).first()
    return [
        name
        for name, minimum in zip(columns, min_values)
        if minimum is not None and minimum < 0
    ]


def with_log_features(
    df: DataFrame, columns: Sequence[str]
) -> tuple[DataFrame, list[str]]:
    """Add each column's log1p as `{name}_log`; return the DataFrame and the skipped columns.

    A column that is missing or contains a negative value is skipped, and its log column is all null.
    """
    existing_cols = [name for name in columns if name in df.columns]
    valid_cols = set(existing_cols) - set(
        find_columns_with_negatives(df, existing_cols) if existing_cols else []
    )
    log_exprs = {
        f"{name}_log": log1p(name) if name in valid_cols else lit(None).cast("double")
        for name in columns
    }
    return df.withColumns(log_exprs), [
        name for name in columns if name not in valid_cols
    ]
