"""Global ordering without a single-partition sort: row numbers, selection, top-k and sampling."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    isnull,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    xxhash64,
)

from tabseries.frames import ColumnOrName
from tabseries.workspace import materialize

SLICE = "_slice"
_ROW_IN_SLICE = "_row_in_slice"

# monotonically_increasing_id() stores the row index within a partition in its lower 33 bits.
_ROW_MASK = (1 << 33) - 1

DIRECT_SELECTION_ROWS = 100_000


class NumberedRows(NamedTuple):
    rows: DataFrame
    total: int


def sort_rows(df: DataFrame, order_by: Sequence[ColumnOrName]) -> DataFrame:
    """Sort like `orderBy`, but spread large groups of tied rows across partitions."""
    return (
        df.withColumn("_origin", spark_partition_id())
        .sort(*order_by, "_origin")
        .drop("_origin")
    )


def sorted_slices(df: DataFrame, order_by: Sequence[ColumnOrName]) -> DataFrame:
    """Sort rows into range partitions (slices), storing the partition ID in column `SLICE`.

    Partition boundaries come from sampling, so the result is materialized to keep them stable
    across downstream reads and retries.
    """
    position_cols = {
        SLICE: spark_partition_id(),
        _ROW_IN_SLICE: monotonically_increasing_id().bitwiseAND(_ROW_MASK),
    }
    return materialize(sort_rows(df, order_by).withColumns(position_cols), "sorted")


def number_rows(
    df: DataFrame, order_by: Sequence[ColumnOrName], name: str, start: int = 1
) -> NumberedRows:
    """Assign consecutive global row numbers, collecting only one count per slice to the driver."""
    sliced = sorted_slices(df, order_by)
    sizes = dict(sliced.groupBy(SLICE).count().collect())
    ordered_sizes = (sizes.get(index, 0) for index in range(max(sizes, default=0)))
    offsets = array(
        *(
            lit(offset).cast("long")
            for offset in accumulate(ordered_sizes, initial=start)
        )
    )
    numbered = sliced.withColumn(name, offsets[col(SLICE)] + col(_ROW_IN_SLICE))
    return NumberedRows(numbered.drop(SLICE, _ROW_IN_SLICE), sum(sizes.values()))


def get_nth_row(
    df: DataFrame, order_by: Sequence[ColumnOrName], n: int, total_rows: int
) -> Row:
    """Return the n-th row (1-based) in sort order. `total_rows` is the row count of `df`."""
    if total_rows <= DIRECT_SELECTION_ROWS:
        return df.orderBy(*order_by).offset(n - 1).first()
    numbered = number_rows(df, order_by, "_place").rows
    return numbered.filter(col("_place") == n).drop("_place").collect()[0]


def top_per_group(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[ColumnOrName],
    k: int,
    name: str = "place",
) -> DataFrame:
    """Return the top `k` rows of each group, numbered from 1.

    For `k` up to 1000, Spark keeps only each partition's top `k` per group before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn(name, row_number).filter(col(name) <= k)


def keep_first(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[str],
    count_col: str = "duplicates_removed",
) -> DataFrame:
    """Deduplicate on `by`, keeping the first row in ascending order and counting those removed."""
    value_cols = [name for name in df.columns if name not in by]
    first_row = min_by(struct(*value_cols), struct(*order_by))
    grouped = df.groupBy(*by).agg(
        first_row.alias("_row"), (count("*") - 1).alias(count_col)
    )
    return grouped.select(*by, "_row.*", count_col)


def keep_last(df: DataFrame, by: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Deduplicate on `by`, keeping the last row in ascending order and preserving its nulls."""
    value_cols = [name for name in df.columns if name not in by]
    last_row = max_by(struct(*value_cols), struct(*order_by))
    return df.groupBy(*by).agg(last_row.alias("_row")).select(*by, "_row.*")


def sample_rows(df: DataFrame, size: int, seed: int) -> DataFrame:
    """Sample exactly `size` distinct rows (all if fewer), based only on row content and `seed`."""
    # Hashing skips nulls, so add null flags to distinguish ("a", null) from (null, "a").
    row_hash = xxhash64(lit(seed), *df.columns, *map(isnull, df.columns))
    return df.distinct().orderBy(row_hash, *df.columns).limit(size)
