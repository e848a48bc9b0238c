"""Skew-aware joins that use broadcasting and salting to handle hot keys."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial
from math import ceil, sqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import AtomicType, VariantType

from tabseries.concurrency import run_concurrently
from tabseries.frames import columns_of_type, alias_columns
from tabseries.workspace import fits_broadcast_threshold, reuse

HOT_KEY_SHARE = 0.001
MIN_HOT_KEY_ROWS = 64
_FACT_SIDE_JOINS = ("inner", "left", "left_semi", "left_anti")


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    key_source: DataFrame | None = None,
    compute_once: bool = False,
    nulls_match: bool = False,
) -> DataFrame:
    """Join a possibly skewed fact table to a lookup table of any size with few rows per key.

    A lookup that fits the broadcast threshold is broadcast to avoid shuffling `facts`. Otherwise
    hot keys are salted, and detecting them takes an extra scan of the join keys in `facts`. If
    `facts` is expensive to compute, either pass a cheaper `key_source` with the same keys, or set
    `compute_once` to materialize it when the lookup cannot be broadcast.

    With `nulls_match`, the join is null-safe and a hot null key is salted like any other.
    """
    if how not in _FACT_SIDE_JOINS:
        raise ValueError(f"how must be one of {_FACT_SIDE_JOINS}, not {how!r}")
    if nulls_match:
        keys_df = (
            None
            if key_source is None
            else key_source.withColumns(_wrap_keys_in_structs(facts, lookup, on))
        )
        join_fn = partial(
            lookup_join, how=how, key_source=keys_df, compute_once=compute_once
        )
        return _null_safe_join(join_fn, facts, lookup, on)
    lookup = reuse(lookup, "lookup")
    if fits_broadcast_threshold(lookup):
        return facts.join(broadcast(lookup), list(on), how)
    if compute_once:
        facts = reuse(facts, "facts")
    key_hash = _key_hash(facts, lookup, on)
    hot_hashes = _find_hot_key_hashes(
        facts if key_source is None else key_source, key_hash
    )
    if not hot_hashes:
        return facts.join(lookup, list(on), how)
    num_salts = when(key_hash.isin(hot_hashes), _shuffle_partitions(facts)).otherwise(1)
    salt_col = _unused_name("_salt", facts, lookup)
    salted = _with_salt(facts, salt_col, num_salts)
    replicated = _explode_salts(lookup, salt_col, num_salts)
    return salted.join(replicated, [*on, salt_col], how).drop(salt_col)


def balanced_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], nulls_match: bool = False
) -> DataFrame:
    """Inner join two DataFrames that may have hot keys on either or both sides.

    Each hot key is salted on the skewed side and replicated on the other. A key that is hot on
    both sides is salted in two dimensions, forming a square grid. Both inputs are scanned twice.
    With `nulls_match`, the join is null-safe.
    """
    if nulls_match:
        return _null_safe_join(balanced_join, left, right, on)
    num_partitions = _shuffle_partitions(left)
    key_hash = _key_hash(left, right, on)
    hot_key_jobs = (
        partial(_find_hot_key_hashes, side, key_hash) for side in (left, right)
    )
    hot_left, hot_right = map(set, run_concurrently(left.sparkSession, *hot_key_jobs))
    when_both_hot = when(
        key_hash.isin(*hot_left & hot_right), ceil(sqrt(num_partitions))
    )
    num_left_salts = when_both_hot.when(
        key_hash.isin(*hot_left), num_partitions
    ).otherwise(1)
    num_right_salts = when_both_hot.when(
        key_hash.isin(*hot_right), num_partitions
    ).otherwise(1)
    left = _explode_salts(
        _with_salt(left, "_row", num_left_salts), "_column", num_right_salts
    )
    right = _explode_salts(
        _with_salt(right, "_column", num_right_salts), "_row", num_left_salts
    )
    join_keys = [*on, "_row", "_column"]
    if hot_left & hot_right:
        # Repartition explicitly: Spark sizes tasks by input, but the join output dominates here.
        left, right = left.repartition(num_partitions, *join_keys), right.repartition(
            num_partitions, *join_keys
        )
    return left.join(right, join_keys).drop("_row", "_column")


def _null_safe_join(
    join_fn: Callable[..., DataFrame],
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
) -> DataFrame:
    """Run `join_fn` on struct-wrapped keys, then restore the left side's original keys."""
    wrapped_keys = _wrap_keys_in_structs(left, right, keys)
    backup_col = _unused_name("_keys", left, right)
    restored_keys = {key: col(key)["value"] for key in keys}
    if left.select(*keys).dtypes != right.select(*keys).dtypes:
        # Casting back from the common type could alter a key, such as a long that became a double.
        left = left.withColumn(backup_col, struct(*keys))
        restored_keys = {key: col(backup_col)[key] for key in keys}
    joined = join_fn(
        left.withColumns(wrapped_keys), right.withColumns(wrapped_keys), keys
    )
    return joined.withColumns(restored_keys).drop(backup_col)


def _wrap_keys_in_structs(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> dict[str, Column]:
    """Wrap each join key in a non-null struct so that null keys compare equal."""
    values = _cast_keys_to_common_types(left, right, keys)
    return {key: struct(value.alias("value")) for key, value in zip(keys, values)}


def _cast_keys_to_common_types(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> list[Column]:
    common_schema = left.select(*keys).union(right.select(*keys)).schema
    return [col(key).cast(field.dataType) for key, field in zip(keys, common_schema)]


def _unused_name(name: str, left: DataFrame, right: DataFrame) -> str:
    while name in map(str.lower, (*left.columns, *right.columns)):
        name += "_"
    return name


def _key_hash(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    """Hash the join keys. Equal keys, such as 1 and 1.0, must hash equally or rows would be lost.

    Hashing does not respect collations or the session's string coercion rules. For such keys the
    hash is null, so none is treated as hot and skew is left to adaptive query execution.
    """
    for (_, left_type), (_, right_type) in zip(
        left.select(*keys).dtypes, right.select(*keys).dtypes
    ):
        if "collate" in left_type + right_type or ("string" in left_type) != (
            "string" in right_type
        ):
            return lit(None).cast("long")
    return xxhash64(*_cast_keys_to_common_types(left, right, keys))


def _find_hot_key_hashes(df: DataFrame, key_hash: Column) -> list[int]:
    """Return the hashes of keys exceeding HOT_KEY_SHARE of the rows (at most 1 / HOT_KEY_SHARE)."""
    counts = df.groupBy(key_hash.alias("key")).count()
    # Group rare keys under null to keep the result small while preserving the total row count.
    frequent_key = when(col("count") >= MIN_HOT_KEY_ROWS, col("key")).alias("key")
    grouped_counts = counts.groupBy(frequent_key).agg(F.sum("count").alias("rows"))
    threshold = HOT_KEY_SHARE * grouped_counts.agg(F.sum("rows")).scalar()
    return [
        key
        for key, _ in grouped_counts.filter(col("rows") > threshold).collect()
        if key is not None
    ]


def _shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _with_salt(df: DataFrame, salt_col: str, num_salts: Column) -> DataFrame:
    unhashable = columns_of_type(df, VariantType)
    hash_cols = [
        col(_quote_identifier(c))
        for c in columns_of_type(df, AtomicType)
        if c not in unhashable
    ]
    # The partition ID spreads duplicate rows and, unlike a random salt, is stable on task retry.
    salt = pmod(F.hash(*hash_cols, spark_partition_id()), num_salts)
    return df.withColumn(salt_col, when(num_salts > 1, salt).otherwise(0))


def _explode_salts(df: DataFrame, salt_col: str, num_salts: Column) -> DataFrame:
    return df.withColumn(salt_col, explode(sequence(lit(0), num_salts - 1)))


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def with_group_aggregates(
    df: DataFrame, by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add group-level aggregates to each row without shuffling a whole group into one partition.

    Rows with a null in `by` are dropped.
    """
    return lookup_join(df, df.groupBy(*by).agg(*alias_columns(aggregates)), by)


def filter_by_group_size(
    df: DataFrame,
    by: Sequence[str],
    min_size: int,
    size: str = "group_size",
    weight: str | None = None,
) -> DataFrame:
    """Keep groups whose row count or total `weight` is at least `min_size`, adding it as `size`."""
    group_sizes = df.groupBy(*by).agg(
        (F.sum(weight) if weight else count("*")).alias(size)
    )
    return lookup_join(df, group_sizes.filter(col(size) >= min_size), by)


def filter_to_group_minimum(
    df: DataFrame, by: Sequence[str], value_col: str
) -> DataFrame:
    """Keep rows with their group's minimum non-null `value_col`, including ties and duplicates."""
    group_minimums = df.groupBy(*by).agg(F.min(value_col).alias(value_col))
    return lookup_join(df, group_minimums, [*by, value_col], "left_semi")


def unmatched(
    dimension: DataFrame, facts: DataFrame, on: Sequence[str], nulls_match: bool = False
) -> DataFrame:
    """Return the dimension rows that have no matching fact row."""
    if nulls_match:
        return _null_safe_join(unmatched, dimension, facts, on)
    return dimension.join(facts.select(*on).distinct(), list(on), "left_anti")


def right_join_with_indicator(
    facts: DataFrame,
    dimension: DataFrame,
    on: Sequence[str],
    indicator_col: str = "matched",
    nulls_match: bool = False,
) -> DataFrame:
    """Perform a right outer join, setting `indicator_col` to 'both' or 'right_only'.

    Unions an inner join and an anti join because Spark cannot broadcast a join's preserved side.
    """
    matched = lookup_join(facts, dimension, on, nulls_match=nulls_match)
    right_only = unmatched(dimension, facts, on, nulls_match).withColumn(
        indicator_col, lit("right_only")
    )
    return matched.withColumn(indicator_col, lit("both")).unionByName(
        right_only, allowMissingColumns=True
    )
