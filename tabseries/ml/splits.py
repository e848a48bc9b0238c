"""Exact-size train/test splits without a global sort.

Rows are counted per coarse bucket of the sort key (a date or a hash prefix), and only the bucket
containing the split boundary is ranked. Each row is then assigned to a split by comparing its sort
key with that boundary as a literal.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from fractions import Fraction
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    lit,
    md5,
    struct,
    substring,
    unix_date,
    when,
)

from tabseries.frames import aggregate_rows, alias_columns
from tabseries.operators.ordering import get_nth_row, number_rows

SPLIT, TRAIN, TEST = "split", "train", "test"


@dataclass(frozen=True)
class Split:
    """A DataFrame whose `split` column is 'train' or 'test', with the row count of each set."""

    rows: DataFrame
    train_rows: int
    test_rows: int

    @property
    def train(self) -> DataFrame:
        return self.rows.filter(col(SPLIT) == TRAIN)

    @property
    def test(self) -> DataFrame:
        return self.rows.filter(col(SPLIT) == TEST)

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> Split:
        """Return the split with `func` applied. `func` must preserve every row."""
        return Split(func(self.rows), self.train_rows, self.test_rows)

    def size_columns(self) -> list[Column]:
        sizes = {"train_rows": self.train_rows, "test_rows": self.test_rows}
        return [lit(size).cast("long").alias(name) for name, size in sizes.items()]

    def spans(self, date_col: str) -> DataFrame:
        """Return the row count and date range of the train and test sets."""
        split_dates = {
            split: when(col(SPLIT) == split, col(date_col)) for split in (TRAIN, TEST)
        }
        agg_exprs = {
            split: {
                "rows": count(date),
                "first_date": F.min(date),
                "last_date": F.max(date),
            }
            for split, date in split_dates.items()
        }
        return aggregate_rows(self.rows, SPLIT, agg_exprs)


def random_split(df: DataFrame, key_col: str, test_fraction: float, seed: int) -> Split:
    """Hold out `test_fraction` of the rows, rounded up, by a seeded hash of the unique `key_col`."""
    key_hash = _seeded_hash(key_col, seed)
    is_test, test_rows, total_rows = _first_n_rows_condition(
        df,
        [substring(key_hash, 1, 2), key_hash],
        lambda num_rows: _test_size(num_rows, test_fraction),
    )
    split_label = when(is_test, TEST).otherwise(TRAIN)
    return Split(df.withColumn(SPLIT, split_label), total_rows - test_rows, test_rows)


def temporal_split(
    df: DataFrame, date_col: str, tiebreak_cols: Sequence[str], test_fraction: float
) -> Split:
    """Hold out the latest `test_fraction` of the rows, rounded up.

    `date_col` and `tiebreak_cols` must form a non-null unique key. One date may appear in both sets.
    """
    is_train, train_rows, total_rows = _first_n_rows_condition(
        df,
        [unix_date(date_col), *map(col, tiebreak_cols)],
        lambda num_rows: num_rows - _test_size(num_rows, test_fraction),
    )
    split_label = when(is_train, TRAIN).otherwise(TEST)
    return Split(df.withColumn(SPLIT, split_label), train_rows, total_rows - train_rows)


def expanding_window_splits(
    df: DataFrame, date_col: str, tiebreak_cols: Sequence[str], folds: int
) -> list[Split]:
    """Build splits that test on consecutive trailing windows and train on all preceding rows.

    Each test window has `row count // (folds + 1)` rows. Rows after it are excluded from that split.
    """
    total_rows = df.count()
    order_by = [unix_date(date_col), *map(col, tiebreak_cols)]
    if not 0 < folds < total_rows:
        raise ValueError(
            f"{folds} folds need more than {folds} complete rows; there are {total_rows}"
        )
    test_rows = total_rows // (folds + 1)
    cutoffs = range(total_rows - folds * test_rows, total_rows + 1, test_rows)
    in_first_n = {
        n: _first_n_rows_condition(df, order_by, lambda _, n=n: n)[0] for n in cutoffs
    }
    splits = []
    for train_rows in cutoffs[:-1]:
        split_label = when(in_first_n[train_rows], TRAIN).otherwise(TEST)
        fold_df = df.filter(in_first_n[train_rows + test_rows]).withColumn(
            SPLIT, split_label
        )
        splits.append(Split(fold_df, train_rows, test_rows))
    return splits


def ordered_split(
    df: DataFrame, order_by: Sequence[str], test_fraction: float
) -> Split:
    """Hold out the last `test_fraction` of the rows by an arbitrary sort key, such as a line number.

    There are no buckets to count, so this requires a distributed sort of the whole DataFrame.
    """
    numbered_df, total_rows = number_rows(df, order_by, "_place")
    test_rows = _test_size(total_rows, test_fraction)
    split_label = when(col("_place") <= total_rows - test_rows, TRAIN).otherwise(TEST)
    return Split(
        numbered_df.withColumn(SPLIT, split_label).drop("_place"),
        total_rows - test_rows,
        test_rows,
    )


def with_stratified_folds(
    df: DataFrame, key_col: str, label_col: str, folds: int, seed: int
) -> DataFrame:
    """Add a zero-based `fold` column. Fold sizes differ by at most one, overall and per label."""
    numbered_df = number_rows(df, [label_col, _seeded_hash(key_col, seed)], "fold").rows
    return numbered_df.withColumn("fold", (col("fold") % folds).cast("int"))


def _seeded_hash(key_col: str, seed: int) -> Column:
    return md5(concat(lit(f"{seed}:"), col(key_col).cast("string")))


def _test_size(num_rows: int, fraction: float) -> int:
    if not 0 <= fraction <= 1:
        raise ValueError(f"the test share must lie between 0 and 1, not {fraction}")
    # Use exact arithmetic: in floating point, 0.07 * 100 is just over 7 and would round up to 8.
    return ceil(Fraction(str(fraction)) * num_rows)


def _first_n_rows_condition(
    df: DataFrame, order_by: Sequence[Column], compute_n: Callable[[int], int]
) -> tuple[Column, int, int]:
    """Return a predicate matching the first n rows by `order_by`, n, and the total row count.

    n is `compute_n(total_rows)`. The first `order_by` expression must have bounded cardinality.
    """
    sort_keys = {f"key_{index}": column for index, column in enumerate(order_by)}
    keys_df = df.select(*alias_columns(sort_keys))
    bucket_counts = sorted(keys_df.groupBy("key_0").count().collect())
    total_rows = sum(size for _, size in bucket_counts)
    n = remaining = compute_n(total_rows)
    for bucket, size in bucket_counts:
        if 0 < remaining <= size:
            nth_row = get_nth_row(
                keys_df.filter(col("key_0") == bucket), list(sort_keys), remaining, size
            )
            boundary = {
                name: lit(nth_row[name]).cast(keys_df.schema[name].dataType)
                for name in sort_keys
            }
            return (
                struct(*alias_columns(sort_keys)) <= struct(*alias_columns(boundary)),
                n,
                total_rows,
            )
        remaining -= size
    return lit(False), 0, total_rows
