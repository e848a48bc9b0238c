"""Frequency tables (counts and shares) for bar charts, histograms, mosaic plots and joint plots."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import product
from typing import Any

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    floor,
    inline,
    least,
    lit,
    map_from_entries,
    posexplode,
    sequence,
    sort_array,
    struct,
    try_divide,
    try_element_at,
    when,
)

from tabseries.frames import alias_columns
from tabseries.functions.numbers import finite_or_null
from tabseries.operators.joins import with_group_aggregates
from tabseries.workspace import reuse


def value_counts(
    df: DataFrame, by: Sequence[str], count_col: str = "n", keep_nulls: bool = False
) -> DataFrame:
    """Count rows grouped by the `by` columns."""
    filtered_df = df if keep_nulls else df.dropna(subset=list(by))
    return filtered_df.groupBy(*by).agg(count("*").alias(count_col))


def level_counts(
    df: DataFrame, columns: Sequence[str], keep_nulls: bool = False
) -> DataFrame:
    """Count rows per `column_name` and `level` for columns of the same type, in one pass."""
    unpivoted_df = df.unpivot([], list(columns), "column_name", "level")
    return value_counts(unpivoted_df, ["column_name", "level"], keep_nulls=keep_nulls)


def top_values(df: DataFrame, column: str, k: int, count_col: str = "n") -> DataFrame:
    """Return the `k` most frequent non-null values, ranked in `place`, lowest value first on ties."""
    top_df = (
        value_counts(df, [column], count_col).orderBy(desc(count_col), column).limit(k)
    )
    sorted_rows = sort_array(collect_list(struct(-col(count_col), column, count_col)))
    ranked_df = top_df.agg(sorted_rows.alias("_top")).select(
        posexplode("_top").alias("_index", "_row")
    )
    return ranked_df.select(
        f"_row.{column}", f"_row.{count_col}", (col("_index") + 1).alias("place")
    )


def with_share(
    counts_df: DataFrame,
    count_col: str = "n",
    by: Sequence[str] = (),
    share_col: str = "share",
) -> DataFrame:
    """Add each row's fraction of the `count_col` total for its group, or overall if `by` is empty."""
    counts_df = reuse(counts_df, "counts")
    if not by:
        return counts_df.withColumn(
            share_col, try_divide(count_col, counts_df.agg(F.sum(count_col)).scalar())
        )
    with_totals_df = with_group_aggregates(counts_df, by, _total=F.sum(count_col))
    return with_totals_df.withColumn(share_col, try_divide(count_col, "_total")).drop(
        "_total"
    )


def shares_by_period(
    df: DataFrame, period_col: str, level_col: str, share_col: str = "share"
) -> DataFrame:
    """Return the count `n` and share of each level per period, filling missing pairs with 0.

    Periods (years, months or days) have bounded cardinality; levels may have high cardinality.
    """
    counts_df = reuse(value_counts(df, [period_col, level_col]), "counts")
    totals_df = counts_df.groupBy(period_col).agg(F.sum("n").alias("_total"))
    period_totals = totals_df.agg(collect_list(struct(period_col, "_total"))).scalar()
    counts_by_period = map_from_entries(collect_list(struct(period_col, "n")))
    levels_df = (
        counts_df.groupBy(level_col)
        .agg(counts_by_period.alias("_seen"))
        .withColumn("_periods", period_totals)
    )
    n = coalesce(try_element_at("_seen", col(period_col)), lit(0))
    return levels_df.select(level_col, "_seen", inline("_periods")).select(
        period_col, level_col, n.alias("n"), (n / col("_total")).alias(share_col)
    )


def pivot_table(
    df: DataFrame,
    by: Sequence[str],
    pivot_col: str,
    pivot_values: Mapping[str, Any],
    value: str | None = None,
    how: str = "sum",
) -> DataFrame:
    """Pivot to wide format. `pivot_values` maps output column names to levels of `pivot_col`.

    Each cell is the sum or mean (`how`) of `value`, or the row count by default. Empty cells are 0.
    """
    agg_func = {"sum": F.sum, "mean": avg}[how]
    value_expr = col(value) if value else lit(1)
    agg_exprs = {
        name: coalesce(agg_func(when(col(pivot_col) == level, value_expr)), lit(0))
        for name, level in pivot_values.items()
    }
    return df.groupBy(*by).agg(*alias_columns(agg_exprs))


def contingency_table(df: DataFrame, levels: Mapping[str, Sequence[Any]]) -> DataFrame:
    """Cross-tabulate two columns over the given levels, ignoring rows with any other value.

    Returns one row per pair of levels, with its count `n`, the `row_total` of its first level, the
    overall `total`, and the `diagonal` count of rows where both columns are equal.
    """
    (first_col, first_levels), (second_col, second_levels) = levels.items()
    cell_counts = {
        (a, b): count_if((col(first_col) == a) & (col(second_col) == b))
        for a, b in product(first_levels, second_levels)
    }
    zero = lit(0).cast("long")
    row_totals = {
        a: sum((cell_counts[a, b] for b in second_levels), zero) for a in first_levels
    }
    cell_structs = [
        struct(
            *alias_columns(
                {
                    first_col: lit(a),
                    second_col: lit(b),
                    "n": n,
                    "row_total": row_totals[a],
                }
            )
        )
        for (a, b), n in cell_counts.items()
    ]
    return df.agg(
        array(*cell_structs).alias("_cells"),
        sum(row_totals.values(), zero).alias("total"),
        sum((n for (a, b), n in cell_counts.items() if a == b), zero).alias("diagonal"),
    ).select(inline("_cells"), "total", "diagonal")


def mosaic_shares(df: DataFrame, levels: Mapping[str, Sequence[Any]]) -> DataFrame:
    """Return `n` and the marginal, conditional and joint shares per level pair for a mosaic plot."""
    return contingency_table(df, levels).select(
        *levels,
        "n",
        try_divide("row_total", "total").alias("marginal_share"),
        try_divide("n", "row_total").alias("conditional_share"),
        try_divide("n", "total").alias("joint_share"),
    )


def with_marginal_totals(
    binned_df: DataFrame, count_col: str, margins: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Add marginal totals to binned counts. Window partitions have one row per bin, not per record."""
    return binned_df.withColumns(
        {
            name: F.sum(count_col).over(Window.partitionBy(*group_cols))
            for name, group_cols in margins.items()
        }
    )


def histogram(df: DataFrame, columns: Sequence[str], num_bins: int) -> DataFrame:
    """Count values in equal-width bins over each column's finite range, including empty bins.

    Returns `measure` (the column name), `bin`, `bin_from`, `bin_to`, `n` and the column's
    `mean`. The maximum falls in the last bin; a constant column's values all fall in the first.
    """
    if num_bins < 1:
        raise ValueError(f"a histogram needs at least one bin, not {num_bins}")
    x = col("x")
    low = col("low")
    high = col("high")
    n = col("n")
    finite_df = df.select(*(finite_or_null(name).alias(name) for name in columns))
    counts_df = value_counts(
        finite_df.unpivot([], list(columns), "measure", "x"), ["measure", "x"]
    )
    # Safe to broadcast: one row per column. Both sides of the join reuse the `counts_df` shuffle.
    ranges_df = counts_df.groupBy("measure").agg(
        F.min(x).alias("low"),
        F.max(x).alias("high"),
        (F.sum(x * n) / F.sum(n)).alias("mean"),
    )
    unclipped_bin = coalesce(
        floor(try_divide(num_bins * (x - low), high - low)), lit(0)
    )
    bin_counts_df = (
        counts_df.join(broadcast(ranges_df), "measure")
        .groupBy(
            *ranges_df.columns,
            least(unclipped_bin, lit(num_bins - 1)).cast("int").alias("bin"),
        )
        .agg(F.sum(n).alias("n"))
        .groupBy(*ranges_df.columns)
        .agg(map_from_entries(collect_list(struct("bin", "n"))).alias("filled"))
    )
    bin_index = col("bin")
    return bin_counts_df.withColumn(
        "bin", explode(sequence(lit(0), lit(num_bins - 1)))
    ).select(
        "measure",
        "bin",
        (low + bin_index * (high - low) / num_bins).alias("bin_from"),
        (low + (bin_index + 1) * (high - low) / num_bins).alias("bin_to"),
        coalesce(try_element_at("filled", bin_index), lit(0)).alias("n"),
        "mean",
    )
