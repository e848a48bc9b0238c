"""Violation counts and pre-write validation for constraints that file formats cannot enforce."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, isnotnull, lit

from tabseries.frames import aggregate_rows, union_by_name


class ConstraintError(ValueError):
    """Raised when rows violate the target table's constraints."""


def count_violations(
    df: DataFrame,
    not_null: Sequence[str] = (),
    unique: Sequence[Sequence[str]] = (),
    checks: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return the number of `violations` per `rule`.

    As in SQL, a check that evaluates to null passes, and keys containing a null are never
    duplicates. For each duplicate key, all rows but one count as violations.
    """
    conditions = {f"{name} is not null": isnotnull(name) for name in not_null}
    conditions.update(checks or {})
    reports = [_count_duplicate_keys(df, key_cols) for key_cols in unique]
    if conditions:
        agg_exprs = {
            rule: {"violations": count_if(~is_valid)}
            for rule, is_valid in conditions.items()
        }
        # Filter first so predicate pushdown can skip valid Parquet row groups using their statistics.
        invalid_df = df.filter(~reduce(and_, conditions.values()))
        reports.append(aggregate_rows(invalid_df, "rule", agg_exprs))
    return union_by_name(reports)


def _count_duplicate_keys(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    counts_df = (
        df.dropna(subset=list(key_cols))
        .groupBy(*key_cols)
        .agg(count("*").alias("_rows"))
    )
    num_duplicates = coalesce(F.sum(col("_rows") - 1), lit(0))
    return aggregate_rows(
        counts_df,
        "rule",
        {f"{', '.join(key_cols)} is unique": {"violations": num_duplicates}},
    )


def require_no_violations(counts_df: DataFrame) -> None:
    """Raise `ConstraintError` listing any violated rules in the output of `count_violations`."""
    violations = sorted(counts_df.filter(col("violations") > 0).collect())
    if violations:
        raise ConstraintError(
            "; ".join(f"{n} rows break '{rule}'" for rule, n in violations)
        )
