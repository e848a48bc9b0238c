"""Keyed daily time series: null filling, lags, rolling statistics and missing dates."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    bit_or,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    covar_pop,
    dayofmonth,
    desc,
    explode,
    expr,
    first,
    greatest,
    inline,
    isnotnull,
    lag,
    last,
    last_day,
    lead,
    least,
    lit,
    sequence,
    signum,
    sort_array,
    stddev_pop,
    stddev_samp,
    struct,
    try_divide,
    try_element_at,
    unix_date,
    when,
)

from tabseries.frames import ColumnOrName, as_column
from tabseries.functions.dates import DateLike, month_start, parse_date_range
from tabseries.functions.numbers import relative_change

Aggregate = Callable[[ColumnOrName], Column]

ROLLING_STATISTICS: dict[str, Aggregate] = {
    "ma": avg,
    "std": stddev_samp,
    "min": F.min,
    "max": F.max,
}


@dataclass(frozen=True)
class Series:
    """Window expression builder for a table with at most one row per `keys` and `day`.

    Steps count rows, not days. All expressions share one window, so any number of them costs one
    shuffle and one sort. Skew is bounded: a century of daily data is only 36,525 rows per key.
    Input with duplicate dates needs `tie_break` columns to order those rows.
    """

    keys: tuple[str, ...]
    day: str
    tie_break: tuple[str, ...] = ()

    @property
    def window(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(self.day, *self.tie_break)

    def earlier(self, value: ColumnOrName, steps: int = 1) -> Column:
        return lag(value, steps).over(self.window) if steps else as_column(value)

    def later(self, value: ColumnOrName, steps: int = 1) -> Column:
        return lead(value, steps).over(self.window)

    def lags(
        self, value: ColumnOrName, num_lags: int, prefix: str
    ) -> dict[str, Column]:
        """Return lags 1 through `num_lags`, named `{prefix}_1` and so on."""
        return {
            f"{prefix}_{steps}": self.earlier(value, steps)
            for steps in range(1, num_lags + 1)
        }

    def repeats_day(self) -> Column:
        """Flag rows with the same date as an earlier row in the series."""
        return self.earlier(self.day).eqNullSafe(col(self.day))

    def first_value(self, value: ColumnOrName) -> Column:
        """Return the first non-null value of the series on every row."""
        full_window = self.window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return first(value, ignorenulls=True).over(full_window)

    def fill_forward(self, value: ColumnOrName) -> Column:
        """Fill nulls with the previous non-null value."""
        running_window = self.window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return last(value, ignorenulls=True).over(running_window)

    def fill_backward(self, value: ColumnOrName) -> Column:
        """Fill nulls with the next non-null value."""
        # A running frame in reverse order is O(n); an unbounded following frame would be O(n^2).
        desc_window = Window.partitionBy(*self.keys).orderBy(
            *map(desc, (self.day, *self.tie_break))
        )
        running_window = desc_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return last(value, ignorenulls=True).over(running_window)

    def fill_both_ways(self, value: ColumnOrName) -> Column:
        """Fill forward and then backward, without a second sort."""
        return coalesce(self.fill_forward(value), self.first_value(value))

    def change(self, value: ColumnOrName, steps: int = 1) -> Column:
        """Return the relative change over `steps` rows, or null if the lagged value is 0."""
        return relative_change(value, self.earlier(value, steps))

    def rebased(self, value: ColumnOrName, base: float = 100.0) -> Column:
        """Rescale the series to start at `base`. A series that starts at 0 becomes all null."""
        return try_divide(value, self.first_value(value)) * base

    def rolling(self, agg_fn: Aggregate, value: ColumnOrName, num_rows: int) -> Column:
        """Aggregate the last `num_rows` values, returning null if any are missing."""
        return when(
            self._is_full(value, num_rows), agg_fn(value).over(self._last(num_rows))
        )

    def rolling_statistics(
        self, value: ColumnOrName, window_sizes: Sequence[int], prefix: str
    ) -> dict[str, Column]:
        """Return rolling mean, std, min and max per window size, named like `{prefix}_ma_7d`."""
        return {
            f"{prefix}_{name}_{num_rows}d": self.rolling(agg_fn, value, num_rows)
            for num_rows in window_sizes
            for name, agg_fn in ROLLING_STATISTICS.items()
        }

    def slope(self, value: ColumnOrName, num_rows: int) -> Column:
        """Return the least-squares slope per step of the last `num_rows` values.

        The result is null if any are missing. Values equidistant from the midpoint are subtracted
        first, so a constant series gives exactly 0 and a large baseline causes no precision loss.
        """
        if num_rows < 2:
            raise ValueError(f"a slope needs at least two rows, not {num_rows}")
        max_lag = num_rows - 1
        weighted_diffs = (
            (max_lag / 2 - steps)
            * (self.earlier(value, steps) - self.earlier(value, max_lag - steps))
            for steps in range(num_rows // 2)
        )
        return when(
            self._is_full(value, num_rows),
            reduce(add, weighted_diffs) / ((num_rows**3 - num_rows) / 12),
        )

    def trend(
        self, value: ColumnOrName, num_rows: int, method: str = "regression"
    ) -> Column:
        """Return the trend of the last `num_rows` values as a slope or an overall `pct_change`."""
        if method == "regression":
            return self.slope(value, num_rows)
        if method == "pct_change":
            return self.change(value, num_rows - 1)
        raise ValueError(f"method must be 'regression' or 'pct_change', not {method!r}")

    def recent_correlation(
        self, x: str, y: str, num_days: int
    ) -> tuple[Column, Column]:
        """Return the non-null pair count and Pearson correlation over the last `num_days` days.

        Unlike the other window frames, this one spans calendar days rather than rows. The
        correlation is null if either column is constant.
        """
        if num_days < 1:
            raise ValueError(f"the window must hold at least one day, not {num_days}")
        date_window = Window.partitionBy(*self.keys).orderBy(unix_date(self.day))
        window = date_window.rangeBetween(1 - num_days, 0)
        is_pair = isnotnull(x) & isnotnull(y)

        def compute_stddev(name: str) -> Column:
            paired = when(is_pair, col(name))
            has_variance = F.min(paired).over(window) < F.max(paired).over(window)
            return when(has_variance, stddev_pop(paired).over(window))

        correlation = try_divide(
            covar_pop(x, y).over(window), compute_stddev(x) * compute_stddev(y)
        )
        clamped = when(F.abs(correlation) > 1, signum(correlation)).otherwise(
            correlation
        )
        return count_if(is_pair).over(window), clamped

    def recur(
        self, df: DataFrame, step_fn: Callable[[Column, Column], dict[str, Column]]
    ) -> DataFrame:
        """Add floating-point columns defined by a recurrence on the previous row.

        `step_fn(previous, row)` computes them from two structs: the previous output row (initially
        null) and the current row. Window functions cannot express this, so each series is collected
        into an array and folded. The date range bounds the array's size.
        """
        output_cols = list(step_fn(lit(None), lit(None)))
        initial_df = df.withColumns(
            {name: lit(None).cast("double") for name in output_cols}
        )
        value_cols = [
            name for name in initial_df.columns if name not in (*self.keys, self.day)
        ]
        sorted_rows = sort_array(collect_list(struct(self.day, *value_cols))).alias(
            "_rows"
        )

        def append_row(acc: Column, row: Column) -> Column:
            values = step_fn(try_element_at(acc, lit(-1)), row)
            fields = (
                values.get(name, row[name]).alias(name)
                for name in (self.day, *value_cols)
            )
            return concat(acc, array(struct(*fields)))

        output_rows = aggregate("_rows", F.slice("_rows", 1, 0), append_row)
        return (
            initial_df.groupBy(*self.keys)
            .agg(sorted_rows)
            .select(*self.keys, inline(output_rows))
        )

    def _last(self, num_rows: int) -> WindowSpec:
        return self.window.rowsBetween(1 - num_rows, Window.currentRow)

    def _is_full(self, value: ColumnOrName, num_rows: int) -> Column:
        return count(value).over(self._last(num_rows)) == num_rows


def build_date_grid(
    keys_df: DataFrame, date_col: str, start: DateLike, end: DateLike
) -> DataFrame:
    """Expand each distinct row of `keys_df` to one row per date in an inclusive range."""
    days = sequence(*map(lit, parse_date_range(start, end)))
    return keys_df.distinct().withColumn(date_col, explode(days))


def find_missing_days(
    keys_df: DataFrame,
    existing_df: DataFrame,
    series: Series,
    start: DateLike,
    end: DateLike,
) -> DataFrame:
    """For each key, return the dates in an inclusive range that are missing from `existing_df`.

    Existing dates are aggregated into one bitmask per key and month to avoid shuffling the full
    grid of keys and dates.
    """
    start_date, end_date = parse_date_range(start, end)
    day, month = col(series.day), col("_month")
    day_bit = call_function("shiftleft", lit(1), dayofmonth(day) - 1)
    bitmasks = (
        existing_df.filter(day.between(start_date, end_date))
        .groupBy(*series.keys, month_start(day).alias("_month"))
        .agg(bit_or(day_bit).alias("_held"))
    )
    months = sequence(
        lit(start_date.replace(day=1)), lit(end_date), expr("INTERVAL 1 MONTH")
    )
    days = sequence(
        greatest(month, lit(start_date)), least(last_day(month), lit(end_date))
    )
    return (
        keys_df.select(*series.keys)
        .distinct()
        .withColumn("_month", explode(months))
        .join(bitmasks, [*series.keys, "_month"], "left")
        .withColumn(series.day, explode(days))
        .filter(coalesce("_held", lit(0)).bitwiseAND(day_bit) == 0)
        .select(*series.keys, series.day)
    )
